WITH classes AS (
    SELECT model_name, data_split, code, sum(if(actual = code, n_rows, 0)) AS truths,
        sum(if(predicted = code, n_rows, 0)) AS calls, sum(if(actual = predicted, n_rows, 0)) AS hits,
        sum(if(actual = code, n_rows * (n_rows - 1) / 2, 0)) AS agreeing,
        coalesce(hits / nullif(calls, 0), 0) AS p, coalesce(hits / nullif(truths, 0), 0) AS r,
        2 * hits / (truths + calls) AS f
    FROM (SELECT *, unnest(list_distinct([actual, predicted])) AS code FROM ${multiclass_confusion_matrix})
    GROUP BY model_name, data_split, code
), models AS (
    SELECT model_name, data_split, sum(truths)::BIGINT AS n_rows, sum(hits) / n_rows AS accuracy,
        avg(p) AS precision_macro, avg(r) AS recall_macro, avg(f) AS f1_macro,
        sum(p * truths) / n_rows AS precision_weighted, sum(r * truths) / n_rows AS recall_weighted,
        sum(f * truths) / n_rows AS f1_weighted, sum(agreeing) AS observed,
        sum(truths * (truths - 1) + calls * (calls - 1)) / 4 AS highest,
        sum(truths * (truths - 1)) * sum(calls * (calls - 1)) / nullif(2 * n_rows * (n_rows - 1), 0) AS expected
    FROM classes GROUP BY model_name, data_split
)
SELECT * EXCLUDE (observed, highest, expected),
    coalesce((observed - expected) / nullif(highest - expected, 0), 1) AS adjusted_rand
FROM models
