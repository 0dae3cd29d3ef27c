SELECT table_name, column_name,
    nullif(first(column_name) OVER (PARTITION BY table_name, data_type, content ORDER BY ordinal_position), column_name)
        AS duplicate_of,
    duplicate_of IS NOT NULL AS is_duplicate
FROM (
    SELECT table_name, column_name, data_type, ordinal_position, list(v ORDER BY row_id) AS content
    FROM ${delivered_cells} GROUP BY ALL
)
