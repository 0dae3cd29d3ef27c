WITH split AS (SELECT (count(*) + 4) // 5 AS n_test, count(*) - n_test AS n_train FROM ${priced_sales})
SELECT dataset, if(dataset LIKE 'score/%', 'model-eval', 'data-cleaning') AS job_name, n_rows
FROM (
    SELECT 'cleaned/product' AS dataset, count(*) AS n_rows FROM ${clean_product_master}
    UNION ALL SELECT 'cleaned/orders', count(*) FROM ${clean_order_ledger}
    UNION ALL SELECT 'cleaned/sales', count(*) FROM ${build_sales_table}
    UNION ALL SELECT unnest(['train/sales/features', 'train/sales/target']), n_train FROM split
    UNION ALL SELECT unnest(['test/sales/features', 'test/sales/target', 'score/sales/output']), n_test FROM split
)
