-- Every cell of both delivered tables as text, with its column's type and position.
WITH cells AS (
    SELECT 'order_ledger' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ${ledger_lines})
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
    UNION ALL
    SELECT 'product_master', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM product_master)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
)
SELECT cells.*, data_type, ordinal_position
FROM cells JOIN information_schema.columns USING (table_name, column_name)
