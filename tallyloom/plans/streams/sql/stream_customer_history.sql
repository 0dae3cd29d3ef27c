SELECT customername, count(*) AS n_lines, min(day) AS first_date, max(day) AS last_date,
    histogram(day)[first_date]::BIGINT AS first_day_lines,
    coalesce(last_date - list(DISTINCT day ORDER BY day DESC)[2], 0) AS days_since_last_purchase
FROM ${cleaned_order_text} JOIN ${ledger_dates} USING (row_id)
WHERE customername IS NOT NULL AND day IS NOT NULL
GROUP BY customername
