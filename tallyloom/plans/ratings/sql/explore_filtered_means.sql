SELECT channel, air_date, count(*) AS n_rows, avg(tvr) AS mean_tvr, avg(duration) AS mean_duration
FROM ${airings}
WHERE genre IN ('Action', 'Drama', 'Comedy') AND channel_slot IN ('13-15', '15-17', '17-19')
    AND channel IS NOT NULL AND air_date IS NOT NULL
GROUP BY ALL
