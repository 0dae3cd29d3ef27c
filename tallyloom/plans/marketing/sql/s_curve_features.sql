SELECT market, week_start, variable, alpha, s_curve, if(x > 0, 1 / (1 + exp(-rate * x)), x) AS s_logistic, s_adstock
FROM ${media_variants}
