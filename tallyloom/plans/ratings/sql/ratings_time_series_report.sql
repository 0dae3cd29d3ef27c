WITH observed AS (
    SELECT 'channel' AS scope, * FROM ${channel_days}
    UNION ALL
    SELECT 'overall', '', air_date, count(*), avg(tvr)
    FROM tv_ratings WHERE air_date IS NOT NULL AND isfinite(tvr) GROUP BY air_date
), calendar AS (
    SELECT scope, channel, unnest(generate_series(min(air_date), max(air_date), INTERVAL 1 DAY))::DATE AS air_date
    FROM observed GROUP BY scope, channel
)
SELECT scope, channel, air_date, coalesce(n_airings, 0) AS n_airings, mean_tvr,
    avg(mean_tvr) OVER recent AS rolling_mean, stddev_samp(mean_tvr) OVER recent AS rolling_std
FROM calendar LEFT JOIN observed USING (scope, channel, air_date)
WINDOW recent AS (PARTITION BY scope, channel ORDER BY air_date ROWS 6 PRECEDING)
