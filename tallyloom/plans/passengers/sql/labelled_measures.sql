-- One row per labelled passenger and numeric feature, with its finite value or null.
SELECT survived, feature, if(isfinite(stored), stored, NULL) AS v
FROM (SELECT survived, age, fare, relatives::DOUBLE AS relatives FROM passenger_list WHERE survived IN (0, 1))
UNPIVOT INCLUDE NULLS (stored FOR feature IN (age, fare, relatives))
