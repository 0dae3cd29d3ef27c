WITH measures AS (
    SELECT *, abs(v - avg(v) OVER own) > 3 * nullif(stddev_samp(v) OVER own, 0) AS is_outlier
    FROM (SELECT *, tvr AS y FROM ${airings} WHERE channel IS NOT NULL)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (duration, tvr, reach, user_rating))
    WINDOW own AS (PARTITION BY channel, column_name)
)
SELECT channel, column_name, count(*) AS n_rows, count(*) - count(DISTINCT airing_id) AS n_copies,
    count(*) - count(v) AS n_missing, avg(v) AS mean, stddev_samp(v) AS std, median(v) AS median,
    count(*) FILTER (is_outlier) AS n_outliers, nullif(corr(v, y), 'NaN') AS corr_tvr
FROM measures
GROUP BY ALL
