-- One row per passenger and measure, with its finite value or null.
SELECT passenger_id, if(survived IN (0, 1), survived, NULL) AS survived, feature,
    if(isfinite(stored), stored, NULL) AS v
FROM passenger_list UNPIVOT INCLUDE NULLS (stored FOR feature IN (age, fare))
