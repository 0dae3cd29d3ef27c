WITH lines AS (
    SELECT *, CASE WHEN regexp_full_match(quantity, ' *-?[0-9]{1,18} *') THEN quantity::BIGINT END AS units
    FROM ${ledger_lines}
), outcomes AS (
    SELECT units IS NOT NULL AS quantity_integer,
        round_even(units * unit_cost, 0) = round_even(selling_cost, 0) AS cost_total,
        round_even(units * unit_price, 0) = round_even(selling_price, 0) AS price_total
    FROM lines
)
SELECT rule_name, count(holds) AS n_checked, count(*) FILTER (NOT holds) AS n_unexpected,
    n_unexpected / nullif(n_checked, 0) AS unexpected_share, n_unexpected = 0 AS success
FROM outcomes UNPIVOT INCLUDE NULLS (holds FOR rule_name IN (quantity_integer, cost_total, price_total))
GROUP BY rule_name
