WITH prices AS (
    SELECT *, avg(unit_price) FILTER (level_value IS NOT NULL) OVER (PARTITION BY column_name) AS grand_mean,
        avg(unit_price) OVER (PARTITION BY column_name, level_value) AS level_mean
    FROM ${category_values} WHERE unit_price IS NOT NULL
)
SELECT column_name, count(DISTINCT level_value) AS n_levels,
    coalesce(sqrt(
        sum((level_mean - grand_mean) ^ 2) FILTER (level_value IS NOT NULL)
        / nullif(sum((unit_price - grand_mean) ^ 2), 0)
    ), 0) AS eta
FROM prices
GROUP BY ALL
