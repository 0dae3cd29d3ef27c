-- Sales, spend and their ratios per medium and period, at all four period levels.
WITH earned AS (
    SELECT period_level, period_label, term, sum(dollars) AS sales, (
        SELECT first(channel ORDER BY channel <> term, row_id) FROM media_spend WHERE split_part(channel, '.', 1) = term
    ) AS channel
    FROM ${term_contributions} JOIN ${periods} ON day = week_start
    WHERE kind = 'impact'
    GROUP BY period_level, period_label, term
)
SELECT period_level, period_label, term AS channel, sales, spend, sales / nullif(spend, 0) AS roi,
    spend / nullif(sum(spend) OVER own, 0) AS spend_per, sales / nullif(sum(sales) OVER own, 0) AS sales_per,
    sales_per / nullif(spend_per, 0) AS efficiency
FROM earned LEFT JOIN ${booked_spend} USING (period_level, period_label, channel)
WINDOW own AS (PARTITION BY period_label)
