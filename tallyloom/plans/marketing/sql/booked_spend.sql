-- Bookings and spend per period and channel; spend is null without any amount.
SELECT period_level, period_label, channel, count(*) AS n_bookings, sum(amount) FILTER (isfinite(amount)) AS spend
FROM media_spend JOIN ${periods} ON day IS NOT DISTINCT FROM spend_date
WHERE channel IS NOT NULL AND period_label IS NOT NULL
GROUP BY ALL
