WITH amounts AS (
    SELECT row_id, name, v
    FROM ${ledger_lines} UNPIVOT (v FOR name IN (unit_cost, unit_price, selling_cost, selling_price, gp))
), outside AS (
    -- A value is below the quantile at position p exactly if its last copy comes before p, and likewise above.
    SELECT row_id FROM amounts
    WINDOW own AS (PARTITION BY name)
    QUALIFY 100 * (least(count(*) OVER (own ORDER BY v), count(*) OVER (own ORDER BY v DESC)) - 1)
        < count(*) OVER own - 1
)
SELECT row_id, unit_cost, unit_price, selling_cost, selling_price, gp
FROM ${ledger_lines} ANTI JOIN outside USING (row_id)
