-- The sales that get split, with their customer history and price decile.
WITH history AS (
    SELECT *,
        (customername IS NOT NULL AND ledger_date = min(ledger_date) OVER customer)::INT AS first_time_customer,
        if(customername IS NULL, 0, coalesce(ledger_date - lag(ledger_date) OVER customer, 0))
            AS days_since_last_purchase
    FROM ${build_sales_table}
    WINDOW customer AS (PARTITION BY customername ORDER BY ledger_date, row_id)
), priced AS (FROM history WHERE unit_price IS NOT NULL),
cuts AS (
    SELECT unnest(list_transform(range(1, 10), lambda k: xs[k * (len(xs) - 1) // 10 + 1])) AS cut
    FROM (SELECT list(unit_price ORDER BY unit_price) AS xs FROM priced)
)
SELECT *, 1 + (SELECT count(*) FROM cuts WHERE cut < unit_price) AS price_bin FROM priced
