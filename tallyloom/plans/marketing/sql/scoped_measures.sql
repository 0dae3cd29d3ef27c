-- Every measure of every current week, once for all markets ('overall') and once for its own.
SELECT unnest(['overall', 'market']) AS scope, unnest(['', market]) AS member, *
FROM (SELECT * REPLACE (holiday::DOUBLE AS holiday), pos_qty AS sold FROM ${current_weeks})
UNPIVOT INCLUDE NULLS (
    v FOR column_name IN (pos_qty, sales_dollars, tv, radio, paid_search, social, price, rival_price, coverage, holiday)
)
