SELECT * EXCLUDE (spend_per, sales_per) FROM ${media_returns} WHERE period_level <> 'Overall'
