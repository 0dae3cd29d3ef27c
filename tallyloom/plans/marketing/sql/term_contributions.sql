-- Each term's units and dollars per current week.
WITH terms AS (
    SELECT *, market_beta * x AS effect,
        list_position(['intercept', 'price', 'rival_price', 'coverage', 'holiday'], term) AS base_no
    FROM ${model_terms}
), levels AS (
    SELECT *, exp(sum(effect) OVER own) AS predicted, exp(sum(effect) FILTER (base_no > 0) OVER own) AS base_units,
        exp(sum(effect) OVER (own ORDER BY base_no)) AS so_far,
        if(base_no > 0, NULL, predicted - predicted * exp(-effect)) AS raw
    FROM terms
    WINDOW own AS (PARTITION BY market, week_start)
)
SELECT market, week_start, term, if(base_no > 0, 'base', 'impact') AS kind,
    CASE WHEN base_no = 1 THEN so_far WHEN base_no > 1 THEN so_far - so_far * exp(-effect)
    ELSE coalesce(raw + abs(raw) / nullif(sum(abs(raw)) OVER own, 0) * (predicted - base_units - sum(raw) OVER own), 0)
    END AS units,
    units / predicted AS pct_units, units * unit_revenue AS dollars, pos_qty
FROM levels
WINDOW own AS (PARTITION BY market, week_start)
