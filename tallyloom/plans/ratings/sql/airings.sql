-- The ratings with NaN and infinities as null.
SELECT * EXCLUDE (duration, tvr, reach, user_rating),
    if(isfinite(COLUMNS('duration|tvr|reach|user_rating')), COLUMNS('duration|tvr|reach|user_rating'), NULL) AS '\0'
FROM tv_ratings
