WITH amounts AS (
    SELECT row_id, name, v, avg(v) OVER (PARTITION BY name) AS mean,
        3 * stddev_samp(v) OVER (PARTITION BY name) AS reach
    FROM ${ledger_lines} UNPIVOT INCLUDE NULLS (v FOR name IN (unit_cost, selling_price, gp))
), treated AS (
    SELECT row_id, name, if(abs(v - mean) > reach, mean + sign(v - mean) * reach, v) AS capped,
        if(abs(v - mean) > reach, mean, v) AS replaced
    FROM amounts
)
FROM treated
PIVOT (max(capped) AS capped, max(replaced) AS replaced FOR name IN ('unit_cost', 'selling_price', 'gp'))
