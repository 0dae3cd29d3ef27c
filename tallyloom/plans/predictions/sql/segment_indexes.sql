-- Each segment's index per model and kind of outcome, for regression and binary models alike.
WITH counts AS (
    SELECT task, model_name, segment, label, count(*) FILTER (label IN (flag, cell)) AS n_rows
    FROM (
        SELECT *, unnest(if(task = 'binary', ['TP', 'FP', 'FN', 'TN'], ['over predict', 'under predict', 'good']))
            AS label
        FROM ${judged_cases}
        WHERE segment IS NOT NULL
            AND (task = 'regression' OR task = 'binary' AND cell IS NOT NULL AND prediction BETWEEN 0 AND 1)
    )
    GROUP BY ALL
)
SELECT *, round_even(
    100 * n_rows * sum(n_rows) OVER (PARTITION BY task, model_name) / nullif(
        sum(n_rows) OVER (PARTITION BY task, model_name, label)
        * sum(n_rows) OVER (PARTITION BY task, model_name, segment), 0
    ), 0
)::BIGINT AS index_value
FROM counts
