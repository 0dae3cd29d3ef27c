WITH levels AS (
    SELECT row_id, name, avg(unit_price) OVER (PARTITION BY name) AS overall, avg(unit_price) OVER own AS level_mean,
        count(unit_price) OVER own AS n
    FROM ${ledger_lines} UNPIVOT INCLUDE NULLS (level FOR name IN (customername, sku, sales_person))
    WINDOW own AS (PARTITION BY name, level)
)
FROM (SELECT row_id, name, if(n < 2, overall, overall + (level_mean - overall) / (1 + exp(1 - n))) AS x FROM levels)
PIVOT (max(x) AS encoded FOR name IN ('customername', 'sku', 'sales_person'))
