SELECT market, variable, regexp_replace(label, '_[0-9]$', '') AS transformation,
    coalesce(try_cast(label[-1] AS INT), 0) AS parameter, nullif(corr(v, pos_qty), 'NaN') AS coefficient
FROM ${media_variants}
UNPIVOT INCLUDE NULLS (v FOR label IN (adstock_1, adstock_2, adstock_4, lag_1, lag_2, lag_3, s_curve))
GROUP BY market, variable, label
