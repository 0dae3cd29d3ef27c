-- Each medium's filled value per week, with all its values up to that week.
SELECT market, week_start, pos_qty, variable, x,
    list(x) OVER (PARTITION BY market, variable ORDER BY week_start) AS past
FROM ${panel_gap_fill} UNPIVOT INCLUDE NULLS (x FOR variable IN (tv, radio, paid_search, social))
