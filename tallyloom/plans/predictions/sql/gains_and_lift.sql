WITH ranked AS (
    SELECT *, 1 + 10 * (rank() OVER (own ORDER BY prediction DESC) - 1) // count(*) OVER own AS decile,
        avg(actuals) OVER own AS overall_mean, sum(actuals) OVER own AS overall_sum
    FROM ${judged_cases} WHERE task IN ('binary', 'regression')
    WINDOW own AS (PARTITION BY task, model_name)
)
SELECT task, model_name, decile, count(*) AS n_rows, avg(prediction) AS mean_prediction, avg(actuals) AS mean_actual,
    mean_actual / nullif(max(overall_mean), 0) AS lift,
    sum(sum(actuals)) OVER (PARTITION BY task, model_name ORDER BY decile) / nullif(max(overall_sum), 0)
        AS cumulative_gain
FROM ranked
GROUP BY task, model_name, decile
