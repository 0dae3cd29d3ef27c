WITH amounts AS (SELECT *, if(isfinite(v), v, NULL) AS x FROM ${money_values}),
bounds AS (
    SELECT column_name, avg(x) AS mean, stddev_samp(x) AS std,
        quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
    FROM amounts GROUP BY ALL
)
SELECT column_name, count(x) AS n_finite,
    count(*) FILTER (x < mean - 3 * std) AS below_sigma, count(*) FILTER (x > mean + 3 * std) AS above_sigma,
    count(*) FILTER (x < q1 - 1.5 * (q3 - q1)) AS below_iqr, count(*) FILTER (x > q3 + 1.5 * (q3 - q1)) AS above_iqr,
    count(*) FILTER (isinf(v) AND v < 0) AS negative_infinite, count(*) FILTER (isinf(v) AND v > 0) AS positive_infinite
FROM amounts JOIN bounds USING (column_name)
GROUP BY ALL
