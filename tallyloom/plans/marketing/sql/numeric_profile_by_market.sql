SELECT scope, member AS market, column_name, count(v) AS n_values, count(*) - count(v) AS n_missing,
    count(*) FILTER (v = 0) AS n_zero, n_missing / count(*) AS missing_share, avg(v) AS mean, stddev_samp(v) AS std,
    min(v) AS minimum, quantile_cont(v, 0.1) AS p10, quantile_cont(v, 0.25) AS p25, median(v) AS median,
    quantile_cont(v, 0.75) AS p75, quantile_cont(v, 0.9) AS p90, max(v) AS maximum,
    min(week_start) FILTER (v IS NOT NULL) AS min_date, max(week_start) FILTER (v IS NOT NULL) AS max_date
FROM ${scoped_measures}
GROUP BY scope, member, column_name
