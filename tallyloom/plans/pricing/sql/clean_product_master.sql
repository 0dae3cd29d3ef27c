WITH cleaned AS (
    SELECT row_id, nullif(nullif(COLUMNS(* EXCLUDE (row_id)), ''), 'na') AS '\0'
    FROM (
        SELECT row_id, lower(trim(regexp_replace(COLUMNS(* EXCLUDE (row_id)), '[^A-Za-z0-9]+', ' ', 'g'))) AS '\0'
        FROM product_master
    )
)
SELECT * EXCLUDE (row_id, ext_color, ext_memory_size)
    REPLACE (coalesce(color, ext_color) AS color, coalesce(memory_size, ext_memory_size) AS memory_size)
FROM cleaned
WHERE sku IS NOT NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY sku)
