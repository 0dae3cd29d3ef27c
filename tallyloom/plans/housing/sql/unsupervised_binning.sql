SELECT row_id, column_name AS feature,
    if(v IS NULL, NULL, least(1 + coalesce(floor(10 * (v - low) / nullif(high - low, 0)), 0), 10))::INT AS width_bin,
    if(v IS NULL, NULL, 1 + len(list_filter(range(1, 10), lambda k: k * (n - 1) // 10 < below))) AS frequency_bin
FROM (
    SELECT *, min(v) OVER own AS low, max(v) OVER own AS high, count(v) OVER own AS n,
        rank() OVER (own ORDER BY v NULLS LAST) - 1 AS below
    FROM ${block_values}
    WHERE column_name IN ('median_income', 'population', 'median_age')
    WINDOW own AS (PARTITION BY column_name)
)
