-- The latest version of each market's week, with NaN and infinities as null.
SELECT row_id, market, week_start,
    if(isfinite(COLUMNS('qty|dollars|tv|radio|search|social|price|coverage')),
        COLUMNS('qty|dollars|tv|radio|search|social|price|coverage'), NULL) AS '\0',
    holiday, promo_type
FROM mix_panel
QUALIFY row_id = max(row_id) OVER (PARTITION BY market, week_start)
