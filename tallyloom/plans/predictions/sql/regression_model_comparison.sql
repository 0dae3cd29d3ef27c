WITH cases AS (FROM ${judged_cases} WHERE task = 'regression')
SELECT model_name, data_split, count(*) AS n_rows, avg(miss ^ 2) AS mse, sqrt(mse) AS rmse, avg(abs(miss)) AS mae,
    median(abs(miss)) AS median_ae, 100 * avg(abs(miss / nullif(actuals, 0))) AS mape,
    100 * sum(abs(miss)) / nullif(sum(abs(actuals)), 0) AS wmape, 1 - mse / nullif(var_pop(actuals), 0) AS r2
FROM (FROM cases WHERE data_split IN ('train', 'test') UNION ALL SELECT * REPLACE ('full' AS data_split) FROM cases)
GROUP BY model_name, data_split
