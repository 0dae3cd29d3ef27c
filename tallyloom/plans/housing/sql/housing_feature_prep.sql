WITH cells AS ${block_values}, inputs AS (
    SELECT row_id, column_name AS feature, v FROM cells WHERE column_name <> 'median_house_value'
    UNION ALL
    SELECT row_id, 'income_cat', CASE WHEN v > 6 THEN 5 WHEN v > 4.5 THEN 4 WHEN v > 3 THEN 3 WHEN v > 1.5 THEN 2
        WHEN v > 0 THEN 1 END
    FROM cells WHERE column_name = 'median_income'
), filled AS (SELECT row_id, feature, coalesce(v, median(v) OVER (PARTITION BY feature)) AS v FROM inputs),
numbers AS (
    FROM filled
    UNION ALL
    SELECT top.row_id, name, top.v / nullif(bottom.v, 0)
    FROM (VALUES
        ('rooms_per_household', 'total_rooms', 'households'),
        ('population_per_household', 'population', 'households'),
        ('bedrooms_per_room', 'total_bedrooms', 'total_rooms')
    ) AS ratios (name, numerator, denominator)
    JOIN filled AS top ON top.feature = numerator
    JOIN filled AS bottom ON bottom.feature = denominator AND bottom.row_id = top.row_id
)
SELECT row_id, feature, coalesce((v - avg(v) OVER own) / nullif(stddev_pop(v) OVER own, 0), 0) AS feature_value
FROM numbers
WINDOW own AS (PARTITION BY feature)
UNION ALL
SELECT row_id, 'ocean_proximity_' || level, (ocean_proximity IS NOT DISTINCT FROM level)::DOUBLE
FROM (SELECT *, unnest((SELECT list_distinct(list(ocean_proximity)) FROM housing_blocks)) AS level FROM housing_blocks)
