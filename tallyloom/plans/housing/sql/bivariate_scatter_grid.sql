SELECT *, count(*) AS n_rows
FROM (
    SELECT column_name AS feature,
        least(coalesce(floor(20 * (v - min(v) OVER own) / nullif(max(v) OVER own - min(v) OVER own, 0)), 0), 19)::INT
            AS x_cell,
        least(coalesce(floor(20 * (y - min(y) OVER own) / nullif(max(y) OVER own - min(y) OVER own, 0)), 0), 19)::INT
            AS y_cell
    FROM ${block_values}
    WHERE v + y IS NOT NULL AND column_name <> 'median_house_value'
    WINDOW own AS (PARTITION BY column_name)
)
GROUP BY ALL
