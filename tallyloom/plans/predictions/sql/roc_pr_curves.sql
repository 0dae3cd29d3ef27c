SELECT model_name, data_split, threshold,
    count(*) FILTER (prediction > threshold AND actuals = 1) AS tp,
    count(*) FILTER (prediction > threshold AND actuals = 0) AS fp,
    count(*) FILTER (actuals = 1) - tp AS fn, count(*) FILTER (actuals = 0) - fp AS tn,
    fp / nullif(fp + tn, 0) AS false_positive_rate, tp / nullif(tp + fn, 0) AS recall_score,
    tp / nullif(tp + fp, 0) AS precision_score
FROM (SELECT *, unnest(range(101)) / 100 AS threshold FROM prediction_log)
WHERE task = 'binary' AND actuals IN (0, 1) AND prediction BETWEEN 0 AND 1 AND data_split IS NOT NULL
GROUP BY model_name, data_split, threshold
