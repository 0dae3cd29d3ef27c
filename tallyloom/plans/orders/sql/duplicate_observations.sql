SELECT first_row_id, last_row_id, n_copies
FROM (
    SELECT * EXCLUDE (row_id), min(row_id) AS first_row_id, max(row_id) AS last_row_id, count(*) AS n_copies
    FROM ${ledger_lines} GROUP BY ALL
)
WHERE n_copies > 1
