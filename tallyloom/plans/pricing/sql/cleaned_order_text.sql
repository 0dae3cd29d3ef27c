-- The cleaned text columns of every ledger line.
SELECT row_id, nullif(nullif(COLUMNS(* EXCLUDE (row_id)), ''), 'na') AS '\0'
FROM (
    SELECT row_id, lower(trim(regexp_replace(
        COLUMNS('customername|sku|business_unit|sales_person|channel'), '[^A-Za-z0-9]+', ' ', 'g'
    ))) AS '\0'
    FROM order_ledger
)
