SELECT column_name, level_value, count(*) AS n_rows, n_rows / sum(n_rows) OVER (PARTITION BY column_name) AS row_share
FROM ${category_values}
WHERE level_value IS NOT NULL
GROUP BY column_name, level_value
