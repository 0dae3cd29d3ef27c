SELECT model_name, data_split, actuals AS actual, prediction AS predicted, count(*) AS n_rows
FROM ${judged_cases}
WHERE task = 'multiclass' AND data_split IS NOT NULL
GROUP BY ALL
