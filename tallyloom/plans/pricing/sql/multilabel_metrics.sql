WITH baskets AS (
    SELECT customername, 4 * year(ledger_date) + quarter(ledger_date) - 1 AS quarter_no, list(DISTINCT brand) AS brands
    FROM ${build_sales_table}
    WHERE customername IS NOT NULL AND brand IS NOT NULL AND quantity > 0
    GROUP BY ALL
), cases AS (
    SELECT now.quarter_no, now.brands AS truths, coalesce(earlier.brands, []) AS calls,
        len(list_intersect(truths, calls)) AS hits
    FROM baskets AS now
    LEFT JOIN baskets AS earlier ON earlier.customername = now.customername AND earlier.quarter_no = now.quarter_no - 1
), brands AS (
    SELECT quarter_no, count_if(list_contains(truths, brand)) AS n_true,
        2 * count_if(list_contains(truths, brand) AND list_contains(calls, brand))
            / (n_true + count_if(list_contains(calls, brand))) AS f1
    FROM (SELECT *, unnest(list_distinct(list_concat(truths, calls))) AS brand FROM cases)
    GROUP BY quarter_no, brand
), over_brands AS (
    SELECT quarter_no, avg(f1) AS f1_macro, sum(n_true * f1) / sum(n_true) AS f1_weighted FROM brands GROUP BY ALL
)
SELECT concat(quarter_no // 4, '-Q', quarter_no % 4 + 1) AS period, count(*) AS n_cases,
    avg((list_sort(truths) = list_sort(calls))::INTEGER) AS accuracy,
    avg(hits / greatest(len(calls), 1)) AS precision_samples,
    avg(hits / len(truths)) AS recall_samples,
    avg(2 * hits / (len(truths) + len(calls))) AS f1_samples,
    2 * sum(hits) / sum(len(truths) + len(calls)) AS f1_micro,
    any_value(f1_macro) AS f1_macro,
    any_value(f1_weighted) AS f1_weighted
FROM cases JOIN over_brands USING (quarter_no)
GROUP BY quarter_no
