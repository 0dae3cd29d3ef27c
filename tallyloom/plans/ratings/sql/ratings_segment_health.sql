WITH cleaned AS (
    SELECT channel, channel_slot, air_date, nullif(title, 'NA') AS title, nullif(genre, 'NA') AS genre,
        nullif(release_date, 'NA') AS release_date, if(isfinite(duration), duration, NULL) AS duration,
        if(isfinite(tvr), tvr, NULL) AS tvr, if(isfinite(reach), reach, NULL) AS reach,
        if(isfinite(user_rating), user_rating, NULL) AS user_rating
    FROM tv_ratings
    WHERE channel IS NOT NULL AND channel_slot IS NOT NULL
), judged AS (
    SELECT *, list_count(list_filter([
        abs(duration - avg(duration) OVER own) > 3 * nullif(stddev_samp(duration) OVER own, 0),
        abs(tvr - avg(tvr) OVER own) > 3 * nullif(stddev_samp(tvr) OVER own, 0),
        abs(reach - avg(reach) OVER own) > 3 * nullif(stddev_samp(reach) OVER own, 0),
        abs(user_rating - avg(user_rating) OVER own) > 3 * nullif(stddev_samp(user_rating) OVER own, 0)
    ], lambda beyond: beyond)) AS outliers
    FROM cleaned
    WINDOW own AS (PARTITION BY channel, channel_slot)
)
SELECT channel, channel_slot, count(*) AS n_rows,
    1 - (count(air_date) + count(title) + count(genre) + count(release_date) + count(duration) + count(tvr)
        + count(reach) + count(user_rating)) / (8 * n_rows) AS missing_share,
    1 - count(DISTINCT (air_date, title, genre, release_date, duration, tvr, reach, user_rating)) / n_rows
        AS duplicate_row_share,
    sum(outliers)::BIGINT AS n_outliers,
    nullif(corr(tvr, duration), 'NaN'::DOUBLE) AS corr_tvr_duration,
    nullif(corr(tvr, reach), 'NaN'::DOUBLE) AS corr_tvr_reach,
    nullif(corr(tvr, user_rating), 'NaN'::DOUBLE) AS corr_tvr_user_rating,
    nullif(corr(duration, reach), 'NaN'::DOUBLE) AS corr_duration_reach,
    nullif(corr(duration, user_rating), 'NaN'::DOUBLE) AS corr_duration_user_rating,
    nullif(corr(reach, user_rating), 'NaN'::DOUBLE) AS corr_reach_user_rating
FROM judged
GROUP BY channel, channel_slot
