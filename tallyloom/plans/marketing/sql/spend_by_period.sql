SELECT * REPLACE (coalesce(spend, 0) AS spend) FROM ${booked_spend}
