SELECT market, period_level, period_label, term, units, units / nullif(sum(units) OVER own, 0) AS pct_units,
    dollars, dollars / nullif(sum(dollars) OVER own, 0) AS pct_dollars
FROM (
    SELECT market, period_level, period_label, term, sum(units) AS units, sum(dollars) AS dollars
    FROM ${term_contributions} JOIN ${periods} ON day = week_start
    WHERE period_level IN ('Quarterly', 'Yearly')
    GROUP BY ALL
)
WINDOW own AS (PARTITION BY market, period_label)
