WITH parts AS (
    SELECT term, strpos(term, '_market[''') AS start, start > 0 AND ends_with(term[start + 9:], ''']') AS grouped,
        if(grouped, left(term, start - 1), term) AS variable, if(grouped, left(term[start + 9:], -2), NULL) AS market,
        if(isfinite(beta), beta, NULL) AS beta
    FROM market_coefs
)
SELECT term, variable, market, beta, avg(beta) OVER own AS mean_beta, count(beta) OVER own AS n_betas
FROM parts
WINDOW own AS (PARTITION BY variable)
