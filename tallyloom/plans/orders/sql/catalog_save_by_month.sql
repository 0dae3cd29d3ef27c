SELECT unnest(['csv', 'parquet']) AS file_format, *
FROM (
    SELECT coalesce(strftime(day, '%Y-%m'), 'unknown') AS ledger_month, count(*) AS n_rows,
        count(DISTINCT nullif(customername, '')) AS n_customers, sum(selling_price) AS total_selling_price
    FROM ${ledger_lines} JOIN ${ledger_dates} USING (row_id)
    GROUP BY ALL
)
