-- Each line's date, or null if it is no real day.
SELECT row_id, CASE WHEN regexp_full_match(ledger_date, ' *[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} *')
    AND ledger_date NOT LIKE '%/0000%' THEN try_strptime(trim(ledger_date, ' '), '%d/%m/%Y')::DATE END AS day
FROM order_ledger
