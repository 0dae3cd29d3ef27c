SELECT model_name, band, count(*) AS n_rows, n_rows / sum(n_rows) OVER (PARTITION BY model_name) AS row_share,
    avg(abs(miss)) AS mean_ae, avg(abs(miss) / actuals) FILTER (actuals > 0) AS mean_ape
FROM ${judged_cases}
WHERE task = 'regression'
GROUP BY model_name, band
