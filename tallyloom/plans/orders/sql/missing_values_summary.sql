SELECT table_name, column_name, count(*) FILTER (v IS NULL OR v IN ('NA', '', '-')) AS n_missing,
    n_missing / count(*) AS missing_share,
    row_number() OVER (PARTITION BY table_name ORDER BY n_missing DESC, column_name) AS place
FROM ${delivered_cells}
GROUP BY table_name, column_name
