SELECT row_id, order_no::BIGINT AS order_no, invoice_no::BIGINT AS invoice_no, line_no, day AS ledger_date,
    words.customername, words.sku, quantity::BIGINT AS quantity, unit_cost, unit_price, selling_cost, selling_price, gp,
    words.business_unit, words.sales_person, words.channel, words.source_channel
FROM (
    FROM ${ledger_lines} WHERE regexp_full_match(COLUMNS('order_no|invoice_no|quantity'), ' *-?[0-9]{1,18} *')
)
JOIN ${cleaned_order_text} AS words USING (row_id)
JOIN ${ledger_dates} USING (row_id)
WHERE day IS NOT NULL
