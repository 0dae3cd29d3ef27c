SELECT market, week_start, row_id, pos_qty, adstocks.* EXCLUDE (market, week_start)
FROM ${current_weeks} JOIN (
    FROM (SELECT market, week_start, variable, adstock_2 FROM ${media_variants})
    PIVOT (max(adstock_2) AS adstock FOR variable IN ('tv', 'radio', 'paid_search', 'social'))
) AS adstocks USING (market, week_start)
