WITH cells AS (
    SELECT row_id, name, level,
        list_position(['business_unit', 'channel', 'sales_person', 'source_channel'], name) AS no
    FROM order_ledger UNPIVOT (level FOR name IN (business_unit, channel, sales_person, source_channel))
)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY column_a, column_b, level_a) AS share_within_a
FROM (
    SELECT a.name AS column_a, b.name AS column_b, a.level AS level_a, b.level AS level_b, count(*) AS n_rows
    FROM cells AS a JOIN cells AS b ON a.row_id = b.row_id AND a.no < b.no
    GROUP BY ALL
)
