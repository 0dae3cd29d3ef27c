-- The ledger with NaN and infinities as null.
SELECT * REPLACE (
    if(isfinite(unit_cost), unit_cost, NULL) AS unit_cost,
    if(isfinite(unit_price), unit_price, NULL) AS unit_price,
    if(isfinite(selling_cost), selling_cost, NULL) AS selling_cost,
    if(isfinite(selling_price), selling_price, NULL) AS selling_price,
    if(isfinite(gp), gp, NULL) AS gp
)
FROM order_ledger
