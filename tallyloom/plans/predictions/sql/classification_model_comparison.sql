WITH ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
        avg(actuals) OVER (PARTITION BY model_name, data_split ORDER BY prediction DESC) AS precision_here
    FROM ${judged_cases}
    WHERE task = 'binary' AND cell IS NOT NULL AND prediction BETWEEN 0 AND 1 AND data_split IS NOT NULL
    WINDOW rising AS (PARTITION BY model_name, data_split ORDER BY prediction)
)
SELECT model_name, data_split, count(*) FILTER (cell = 'TP') AS tp, count(*) FILTER (cell = 'FP') AS fp,
    count(*) FILTER (cell = 'FN') AS fn, count(*) FILTER (cell = 'TN') AS tn, (tp + tn) / count(*) AS accuracy,
    (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS balanced_accuracy,
    tp / nullif(tp + fp, 0) AS precision_score, tp / nullif(tp + fn, 0) AS recall_score,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
    -avg(ln(greatest(if(actuals = 1, prediction, 1 - prediction), 1e-15))) AS log_loss,
    (sum(mid_rank * actuals) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (tn + fp), 0) AS roc_auc,
    avg(precision_here) FILTER (actuals = 1) AS average_precision
FROM ranked
GROUP BY model_name, data_split
