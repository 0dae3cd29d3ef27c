WITH candidates AS (
    SELECT market, week_start, variable, pos_qty, chosen, best_value
    FROM ${media_variants}
    UNPIVOT INCLUDE NULLS (best_value FOR chosen IN (x AS raw, adstock_1, adstock_2, adstock_4, lag_1, lag_2, lag_3))
), scores AS (
    SELECT market, variable, chosen, nullif(corr(best_value, pos_qty), 'NaN') AS correlation,
        coalesce(correlation >= max(correlation) OVER (PARTITION BY market, variable) - 1e-9, false) AS is_top
    FROM candidates GROUP BY market, variable, chosen
), winners AS (
    FROM scores
    QUALIFY row_number() OVER (PARTITION BY market, variable ORDER BY is_top DESC, chosen <> 'raw', chosen) = 1
)
SELECT market, week_start, variable, chosen, correlation, best_value
FROM candidates JOIN winners USING (market, variable, chosen)
