WITH cells AS (SELECT * REPLACE (nullif(v, 'NA') AS v) FROM ${delivered_cells}),
by_row AS (
    SELECT table_name, count(*) AS n_rows, 1 - count(DISTINCT content) / count(*) AS duplicate_row_share
    FROM (SELECT table_name, list(v ORDER BY ordinal_position) AS content FROM cells GROUP BY table_name, row_id)
    GROUP BY ALL
), by_column AS (
    SELECT table_name, count(*) AS n_columns,
        count_if(data_type <> 'VARCHAR' OR column_name LIKE '%date%') AS numeric_columns,
        avg(missing) AS missing_share, count(*) - count(DISTINCT (data_type, content)) AS duplicate_columns
    FROM (
        SELECT table_name, column_name, data_type, list(v ORDER BY row_id) AS content, avg((v IS NULL)::INT) AS missing
        FROM cells GROUP BY ALL
    )
    GROUP BY ALL
), skus AS (
    SELECT table_name, count_if(tables = 1) AS unmatched_skus, count_if(n > 1) AS repeated_skus
    FROM (
        SELECT table_name, count(*) AS n, count(*) OVER (PARTITION BY v) AS tables
        FROM cells WHERE column_name = 'sku' AND v IS NOT NULL GROUP BY table_name, v
    )
    GROUP BY ALL
)
SELECT table_name, n_rows, n_columns, numeric_columns::INT AS numeric_columns, missing_share, duplicate_row_share,
    duplicate_columns, coalesce(unmatched_skus, 0)::BIGINT AS unmatched_skus,
    coalesce(repeated_skus, 0)::BIGINT AS repeated_skus
FROM by_row JOIN by_column USING (table_name) LEFT JOIN skus USING (table_name)
