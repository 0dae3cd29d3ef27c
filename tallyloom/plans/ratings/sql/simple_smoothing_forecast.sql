WITH series AS (
    SELECT channel, list(mean_tvr ORDER BY air_date) AS ys, unnest(range(1, 101)) / 100 AS alpha
    FROM ${channel_days} GROUP BY channel HAVING count(*) >= 28
), fits AS (
    -- The state is [level, sum of squared errors].
    SELECT *, list_reduce(
        list_transform(ys[:-15], lambda y: [y, 0]),
        lambda state, y: [state[1] + alpha * (y[1] - state[1]), state[2] + (y[1] - state[1]) ^ 2]
    ) AS fit
    FROM series
    QUALIFY row_number() OVER (PARTITION BY channel ORDER BY fit[2], alpha) = 1
)
SELECT channel, alpha, forecast, sqrt(avg((y - forecast) ^ 2)) AS rmse, avg(abs(y - forecast)) AS mae,
    100 * avg(abs((y - forecast) / nullif(y, 0))) AS mape
FROM (SELECT channel, alpha, fit[1] AS forecast, unnest(ys[-14:]) AS y FROM fits)
GROUP BY ALL
