-- One row per line and categorical column.
SELECT column_name, level_value, unit_price
FROM ${ledger_lines} UNPIVOT INCLUDE NULLS (
    level_value FOR column_name IN (customername, sku, business_unit, sales_person, channel, source_channel)
)
