WITH skus AS ${sku_set_analysis}, merges (merge_kind, merged_rows) AS (
    SELECT 'inner', count(*) FROM order_ledger JOIN product_master USING (sku)
    UNION ALL SELECT 'left', count(*) FROM order_ledger LEFT JOIN product_master USING (sku)
    UNION ALL SELECT 'right', count(*) FROM order_ledger RIGHT JOIN product_master USING (sku)
    UNION ALL SELECT 'outer', count(*) FROM order_ledger FULL JOIN product_master USING (sku)
), figures AS (
    SELECT merge_kind,
        (SELECT count(*) FROM skus WHERE presence = 'orders_only') AS a_only,
        (SELECT count(*) FROM skus WHERE presence = 'master_only') AS b_only,
        (SELECT count(*) FROM skus WHERE presence = 'both') AS in_both,
        (SELECT count(*) FROM skus) AS in_either,
        EXISTS (FROM order_ledger WHERE sku IS NULL) AS a_has_nulls,
        EXISTS (FROM product_master WHERE sku IS NULL) AS b_has_nulls,
        NOT EXISTS (FROM skus WHERE repeated_in_master) AS many_to_one,
        merged_rows
    FROM merges
)
SELECT *, (merge_kind IN ('inner', 'left') AND b_only > 0) OR (merge_kind IN ('inner', 'right') AND a_only > 0)
    AS data_loss
FROM figures
