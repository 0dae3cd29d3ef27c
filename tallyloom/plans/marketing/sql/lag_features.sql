SELECT market, week_start, variable, lag_1, lag_2, lag_3, x + lag_1 AS stocking_2, stocking_2 + lag_2 AS stocking_3,
    stocking_3 + lag_3 AS stocking_4
FROM ${media_variants}
