SELECT market, week_start,
    avg(pos_qty) OVER (PARTITION BY week(week_start)) / nullif(avg(pos_qty) OVER (), 0) AS s_index_weekly,
    avg(pos_qty) OVER (PARTITION BY month(week_start)) / nullif(avg(pos_qty) OVER (), 0) AS s_index_monthly,
    row_number() OVER (ORDER BY row_id) AS trend,
    row_number() OVER (PARTITION BY market ORDER BY week_start) AS market_trend
FROM ${current_weeks}
