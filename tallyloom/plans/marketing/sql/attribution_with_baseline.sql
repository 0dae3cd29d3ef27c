WITH levels AS (
    SELECT market, week_start, term, exp(sum(market_beta * x) OVER own) AS predicted,
        exp(sum(market_beta * coalesce(baseline, x)) OVER own) AS at_rest,
        predicted - predicted * exp(market_beta * (baseline - x)) AS raw
    FROM ${model_terms} LEFT JOIN ${baseline_values} USING (term)
    WINDOW own AS (PARTITION BY market, week_start)
)
SELECT market, week_start, replace(term, 'intercept', 'baseline') AS term,
    if(raw IS NULL, at_rest, coalesce(
        raw + abs(raw) / nullif(sum(abs(raw)) OVER own, 0) * (predicted - at_rest - sum(raw) OVER own), 0
    )) AS units,
    units / predicted AS pct_units
FROM levels
WHERE raw IS NOT NULL OR levels.term = 'intercept'
WINDOW own AS (PARTITION BY market, week_start)
