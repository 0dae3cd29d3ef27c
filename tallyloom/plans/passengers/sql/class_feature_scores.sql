WITH labelled AS (SELECT * REPLACE (relatives::DOUBLE AS relatives) FROM passenger_list WHERE survived IN (0, 1)),
measures AS (
    SELECT feature, survived, if(isfinite(v), v, NULL) AS v
    FROM labelled UNPIVOT INCLUDE NULLS (v FOR feature IN (age, fare, relatives))
), numbers AS (
    SELECT *, count(v) OVER own AS n, rank() OVER (own ORDER BY v NULLS LAST) - 1 AS below
    FROM measures
    WINDOW own AS (PARTITION BY feature)
), levels AS (
    SELECT feature, survived, coalesce('=' || level, '') AS level
    FROM labelled UNPIVOT INCLUDE NULLS (level FOR feature IN (travel_class, sex, cabin, embarked))
    UNION ALL
    SELECT feature, survived,
        if(v IS NULL, '', len(list_filter(range(1, 10), lambda k: k * (n - 1) // 10 < below))::VARCHAR)
    FROM numbers
), cells AS (
    SELECT feature, a, b, n, unnest(range(greatest(1, a + b - n), least(a, b) + 1)) AS k
    FROM (SELECT feature, count(*) AS a FROM levels GROUP BY feature, level)
    JOIN (SELECT feature, count(*) AS b FROM levels GROUP BY feature, survived) USING (feature)
    JOIN (SELECT feature, count(*) AS n FROM levels GROUP BY feature) USING (feature)
), by_chance AS (
    SELECT feature, sum(k / n * log2(n * k / (a * b)) * exp(
        lgamma(a + 1) + lgamma(b + 1) + lgamma(n - a + 1) + lgamma(n - b + 1) - lgamma(n + 1)
        - lgamma(k + 1) - lgamma(a - k + 1) - lgamma(b - k + 1) - lgamma(n - a - b + k + 1)
    )) AS expected
    FROM cells
    GROUP BY feature
)
SELECT feature, entropy(level) + entropy(survived) - entropy(survived || level) AS information_gain,
    information_gain - expected AS adjusted_gain, row_number() OVER (ORDER BY adjusted_gain DESC, feature) AS place
FROM levels JOIN by_chance USING (feature)
GROUP BY feature, expected
