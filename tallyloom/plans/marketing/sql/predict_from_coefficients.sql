SELECT market, week_start, exp(sum(market_beta * x)) AS predicted_units, exp(sum(shared_beta * x)) AS shared_units
FROM ${model_terms}
GROUP BY ALL
