WITH ranked AS (
    SELECT column_name AS feature, v, y, count(*) OVER own AS n,
        rank() OVER (own ORDER BY v) - 1 AS below_v, rank() OVER (own ORDER BY y) - 1 AS below_y
    FROM ${block_values}
    WHERE v + y IS NOT NULL AND column_name <> 'median_house_value'
    WINDOW own AS (PARTITION BY column_name)
), binned AS (
    -- A cut lies strictly below a value exactly if its position is among those of the smaller values.
    SELECT *, len(list_filter(range(1, 10), lambda k: k * (n - 1) // 10 < below_v)) AS bin_v,
        len(list_filter(range(1, 10), lambda k: k * (n - 1) // 10 < below_y)) AS bin_y
    FROM ranked
), scores AS (
    SELECT feature, count(*) AS n_rows, nullif(corr(v, y), 'NaN') AS correlation, avg(bits) AS information_gain
    FROM (
        SELECT *, log2(n * count(*) OVER (PARTITION BY feature, bin_v, bin_y)
            / count(*) OVER (PARTITION BY feature, bin_v) / count(*) OVER (PARTITION BY feature, bin_y)) AS bits
        FROM binned
    )
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY information_gain DESC, feature) AS place, place <= 4 AS selected FROM scores
