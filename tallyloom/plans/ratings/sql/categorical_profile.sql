WITH levels AS (
    SELECT column_name, level, count(*) AS n, min(air_date) AS first_day, max(air_date) AS last_day,
        n = max(n) FILTER (level IS NOT NULL) OVER (PARTITION BY column_name) AS is_mode
    FROM tv_ratings UNPIVOT INCLUDE NULLS (level FOR column_name IN (channel, channel_slot, title, genre, release_date))
    GROUP BY column_name, level
)
SELECT column_name, sum(if(level IS NULL, n, 0))::BIGINT AS n_missing, n_missing / sum(n) AS missing_share,
    count(*) AS n_categories, string_agg(level, '|' ORDER BY level) FILTER (is_mode) AS modes,
    min(first_day) FILTER (level IS NOT NULL) AS min_date, max(last_day) FILTER (level IS NOT NULL) AS max_date
FROM levels
GROUP BY column_name
