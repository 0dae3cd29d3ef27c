-- Each channel's mean rating per day on air.
SELECT channel, air_date, count(*) AS n_airings, if(min(tvr) = max(tvr), min(tvr), avg(tvr)) AS mean_tvr
FROM tv_ratings
WHERE channel IS NOT NULL AND air_date IS NOT NULL AND isfinite(tvr)
GROUP BY ALL
