SELECT model_name, segment, label AS cell, n_rows, index_value FROM ${segment_indexes} WHERE task = 'binary'
