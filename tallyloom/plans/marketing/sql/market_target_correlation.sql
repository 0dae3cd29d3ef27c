SELECT scope, member AS market, column_name, count(v + sold) AS n_pairs, nullif(corr(v, sold), 'NaN') AS correlation
FROM ${scoped_measures}
WHERE column_name <> 'pos_qty'
GROUP BY scope, member, column_name
