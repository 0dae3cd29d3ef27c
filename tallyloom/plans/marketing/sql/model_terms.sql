-- One row per current week and model term, with its input x, its shared beta and the market's own beta.
WITH inputs AS (
    SELECT market, week_start, pos_qty, sales_dollars / nullif(pos_qty, 0) AS unit_revenue, term,
        if(term IN ('intercept', 'holiday'), greatest(v, 0), ln(1 + greatest(v, 0))) AS x
    FROM (SELECT * REPLACE (holiday::DOUBLE AS holiday), 1::DOUBLE AS intercept FROM ${current_weeks})
    UNPIVOT INCLUDE NULLS (
        v FOR term IN (intercept, price, rival_price, coverage, holiday, tv, radio, paid_search, social)
    )
)
SELECT inputs.*, coalesce(shared.beta, 0) AS shared_beta, shared_beta + coalesce(own.beta, 0) AS market_beta
FROM inputs
LEFT JOIN mix_coefs AS shared
    ON shared.term = replace(inputs.term, 'intercept', 'global_intercept') AND isfinite(shared.beta)
LEFT JOIN market_coefs AS own ON own.term = inputs.term || '_market[''' || market || ''']'
    AND inputs.term IN ('intercept', 'tv') AND isfinite(own.beta)
