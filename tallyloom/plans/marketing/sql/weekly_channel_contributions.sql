SELECT week_start, count(DISTINCT market) AS n_markets, sum(pos_qty) FILTER (term = 'intercept') AS actual_units,
    sum(units) AS predicted_units, sum(units) FILTER (kind = 'base') AS base_units,
    sum(units) FILTER (term = 'tv') AS tv, sum(units) FILTER (term = 'radio') AS radio,
    sum(units) FILTER (term = 'paid_search') AS paid_search, sum(units) FILTER (term = 'social') AS social
FROM ${term_contributions}
GROUP BY ALL
