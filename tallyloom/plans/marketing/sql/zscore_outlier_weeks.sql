SELECT scope, market, column_name, week_start, v AS observed,
    (v - avg(v) OVER own) / nullif(stddev_samp(v) OVER own, 0) AS z
FROM ${scoped_measures}
WINDOW own AS (PARTITION BY scope, member, column_name)
QUALIFY abs(z) > 3 AND min(v) OVER own < max(v) OVER own
