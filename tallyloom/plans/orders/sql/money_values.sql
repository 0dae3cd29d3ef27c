-- One row per line and money column, with the value as stored.
SELECT column_name, v
FROM order_ledger UNPIVOT INCLUDE NULLS (v FOR column_name IN (unit_cost, unit_price, selling_cost, selling_price, gp))
