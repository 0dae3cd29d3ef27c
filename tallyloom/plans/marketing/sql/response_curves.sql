WITH steps AS (
    SELECT channel, unnest(range(1, 31)) AS step_no, if(isfinite(beta), beta, 0) AS beta, sales, spend
    FROM ${media_returns} LEFT JOIN mix_coefs ON term = channel
    WHERE period_label = (SELECT year(max(week_start))::VARCHAR FROM mix_panel)
)
SELECT channel, step_no, step_no / 10 - 1 AS multiplier, beta, sales, spend, spend * step_no / 10 AS new_spend,
    new_spend - spend AS spend_change, if(spend <> 0, sales * (step_no / 10) ^ beta, NULL) AS new_sales_loglog,
    if(spend <> 0, sales * (exp(beta * step_no / 10) - 1), NULL) AS new_sales_semilog
FROM steps
