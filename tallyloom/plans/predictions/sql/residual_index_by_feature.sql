SELECT model_name, segment, label AS flag, n_rows, index_value FROM ${segment_indexes} WHERE task = 'regression'
