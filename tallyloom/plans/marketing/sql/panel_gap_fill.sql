SELECT market, week_start, coalesce(
    last_value(COLUMNS(* EXCLUDE (row_id, market, week_start)) IGNORE NULLS) OVER (own ORDER BY week_start DESC),
    last_value(COLUMNS(* EXCLUDE (row_id, market, week_start)) IGNORE NULLS) OVER (own ORDER BY week_start)
) AS '\0'
FROM ${current_weeks}
WINDOW own AS (PARTITION BY market)
