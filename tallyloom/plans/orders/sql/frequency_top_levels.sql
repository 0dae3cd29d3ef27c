SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, level_value) AS place,
    level_value, n_rows, row_share
FROM ${order_value_counts}
QUALIFY place <= 10
