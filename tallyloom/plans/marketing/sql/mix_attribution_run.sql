SELECT * EXCLUDE (period_level, period_label) FROM ${media_returns} WHERE period_level = 'Overall'
