-- The cases with a finite actual and prediction, with the kind of their outcome.
SELECT *, prediction - actuals AS miss,
    CASE WHEN prediction > actuals * 1.3 THEN 'OverPrediction' WHEN prediction < actuals * 0.7 THEN 'UnderPrediction'
        ELSE 'Others' END AS band,
    CASE WHEN actuals <= 100 OR band = 'Others' THEN 'good' WHEN band = 'OverPrediction' THEN 'over predict'
        ELSE 'under predict' END AS flag,
    CASE WHEN actuals IN (0, 1)
        THEN if((prediction > 0.5) = (actuals = 1), 'T', 'F') || if(prediction > 0.5, 'P', 'N') END AS cell
FROM prediction_log
WHERE isfinite(actuals) AND isfinite(prediction)
