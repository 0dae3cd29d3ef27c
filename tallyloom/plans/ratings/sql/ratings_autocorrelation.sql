WITH days AS ${channel_days}
SELECT later.channel, lag_days, count(earlier.mean_tvr) AS n_pairs,
    nullif(corr(later.mean_tvr, earlier.mean_tvr), 'NaN') AS autocorrelation
FROM (SELECT *, unnest(range(1, 15))::INT AS lag_days FROM days) AS later
LEFT JOIN days AS earlier ON earlier.channel = later.channel AND earlier.air_date = later.air_date - lag_days
GROUP BY ALL
