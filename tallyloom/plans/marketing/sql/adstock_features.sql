SELECT market, week_start, variable, x AS filled_value, adstock_1, adstock_2, adstock_4 FROM ${media_variants}
