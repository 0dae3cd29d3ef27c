SELECT sku, CASE WHEN m.n IS NULL THEN 'orders_only' WHEN o.n IS NULL THEN 'master_only' ELSE 'both' END AS presence,
    coalesce(o.n, 0) AS order_rows, coalesce(m.n, 0) AS master_rows,
    order_rows / (SELECT nullif(count(*), 0) FROM order_ledger) AS order_share, master_rows > 1 AS repeated_in_master
FROM (SELECT sku, count(*) AS n FROM order_ledger GROUP BY sku) AS o
FULL JOIN (SELECT sku, count(*) AS n FROM product_master GROUP BY sku) AS m USING (sku)
WHERE sku IS NOT NULL
