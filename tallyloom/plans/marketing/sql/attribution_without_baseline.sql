SELECT market, week_start, term, kind, units, pct_units FROM ${term_contributions}
