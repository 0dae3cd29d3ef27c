WITH prices AS (
    FROM ${category_values}
    WHERE column_name IN ('customername', 'sku', 'channel') AND level_value IS NOT NULL AND unit_price IS NOT NULL
), boxes AS (
    SELECT column_name, level_value, count(*) AS n_rows, quantile_cont(unit_price, 0.25) AS q1,
        median(unit_price) AS median, quantile_cont(unit_price, 0.75) AS q3
    FROM prices GROUP BY ALL
)
SELECT column_name, level_value, n_rows, q1, median, q3, min(unit_price) FILTER (inside) AS whisker_low,
    max(unit_price) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM (
    SELECT *, unit_price BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM prices JOIN boxes USING (column_name, level_value)
)
GROUP BY ALL
