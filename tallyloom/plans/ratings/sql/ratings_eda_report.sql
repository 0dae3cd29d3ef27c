WITH rated AS (SELECT *, tvr AS y FROM ${airings}), texts AS (
    SELECT column_name, nullif(stored, 'NA') AS level, if(level IS NULL, NULL, y) AS rating,
        avg(rating) OVER (PARTITION BY column_name) AS grand_mean,
        avg(rating) OVER (PARTITION BY column_name, level) AS level_mean
    FROM rated UNPIVOT INCLUDE NULLS (stored FOR column_name IN (channel, channel_slot, title, genre, release_date))
)
SELECT column_name, 'numeric' AS kind, count(*) - count(v) AS n_missing, count(DISTINCT v) AS n_distinct,
    avg(v) AS mean, stddev_samp(v) AS std, nullif(corr(v, y), 'NaN') AS association
FROM rated UNPIVOT INCLUDE NULLS (v FOR column_name IN (duration, tvr, reach, user_rating))
GROUP BY column_name
UNION ALL
SELECT column_name, 'text', count(*) - count(level), count(DISTINCT level), NULL, NULL, coalesce(sqrt(
    sum((level_mean - grand_mean) ^ 2) FILTER (rating IS NOT NULL) / nullif(sum((rating - grand_mean) ^ 2), 0)
), 0)
FROM texts
GROUP BY column_name
