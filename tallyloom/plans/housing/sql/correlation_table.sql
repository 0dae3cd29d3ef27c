WITH cells AS ${block_values}
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.v + b.v) AS n_pairs,
    covar_samp(a.v, b.v) AS covariance, nullif(corr(a.v, b.v), 'NaN') AS correlation,
    abs(correlation) AS abs_correlation, coalesce(abs_correlation > 0.6, false) AS is_high
FROM cells AS a JOIN cells AS b ON a.row_id = b.row_id AND a.column_name < b.column_name
GROUP BY column_a, column_b
