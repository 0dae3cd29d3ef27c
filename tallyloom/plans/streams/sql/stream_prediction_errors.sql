SELECT model_name, scored_at::DATE AS scored_date, count(*) AS n_rows, sqrt(avg(miss ^ 2)) AS rmse,
    100 * sum(abs(miss)) / nullif(sum(abs(actuals)), 0) AS wmape,
    count(*) FILTER (band = 'OverPrediction') AS n_over, count(*) FILTER (band = 'UnderPrediction') AS n_under
FROM ${judged_cases}
WHERE task = 'regression' AND scored_at IS NOT NULL
GROUP BY ALL
