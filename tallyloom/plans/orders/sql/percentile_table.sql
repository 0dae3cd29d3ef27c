WITH sorted AS (SELECT column_name, list(v ORDER BY v) FILTER (isfinite(v)) AS xs FROM ${money_values} GROUP BY ALL)
SELECT column_name, unnest(points) AS per_mille,
    unnest(list_transform(points, lambda p:
        xs[(len(xs) - 1) * p // 1000 + 1] * (1 - (len(xs) - 1) * p % 1000 / 1000)
        + xs[((len(xs) - 1) * p + 999) // 1000 + 1] * ((len(xs) - 1) * p % 1000 / 1000)
    )) AS percentile_value
FROM (SELECT *, range(0, 1001, 10) || [2, 4, 6, 8, 992, 994, 996, 998] AS points FROM sorted)
