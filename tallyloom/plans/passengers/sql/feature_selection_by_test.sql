WITH classes AS (
    SELECT feature, count(v) AS n, avg(v) AS mean, if(min(v) < max(v), var_pop(v) * count(v), 0) AS squares
    FROM ${labelled_measures}
    GROUP BY feature, survived
), levels AS (
    SELECT feature, level, count(level) AS n, count(level) FILTER (survived = 1) AS ones
    FROM (FROM passenger_list WHERE survived IN (0, 1))
    UNPIVOT INCLUDE NULLS (level FOR feature IN (travel_class, sex, cabin, embarked, ticket, full_name))
    GROUP BY ALL
), tests AS (
    SELECT feature, 'f' AS test_name, sum(n)::BIGINT AS n_rows, sum(n)::BIGINT - 2 AS dof, if(count(mean) = 2,
        product(n) / sum(n) * (max(mean) - min(mean)) ^ 2 / nullif(sum(squares), 0) * (sum(n) - 2), NULL
    ) AS statistic
    FROM classes
    GROUP BY feature
    UNION ALL
    SELECT feature, 'chi_square', sum(n)::BIGINT, count(level) - 1,
        if(count(level) > 1, sum((ones - n * rate) ^ 2 / nullif(n * rate * (1 - rate), 0)), NULL)
    FROM (SELECT *, sum(ones) OVER own / sum(n) OVER own AS rate FROM levels WINDOW own AS (PARTITION BY feature))
    GROUP BY feature
), terms AS (
    -- The lower tails are the power series of the incomplete beta and gamma functions.
    SELECT feature, exp(if(test_name = 'f',
        lgamma(a + j + 0.5) - lgamma(j + 1.5) - lgamma(a) + (j + 0.5) * ln(x / (a + x)) + a * ln(a / (a + x)),
        (a + j) * ln(x) - x - lgamma(a + j + 1)
    )) AS term
    FROM (
        SELECT *, dof / 2 AS a, statistic / 2 AS x,
            unnest(range((statistic + 100 * (1 + statistic / dof))::BIGINT)) AS j
        FROM tests
        WHERE statistic > 0
    )
), tails AS (
    SELECT *, if(statistic IS NULL, NULL, greatest(1 - coalesce(below, 0), 0)) AS p_value
    FROM tests LEFT JOIN (SELECT feature, sum(term) AS below FROM terms GROUP BY feature) USING (feature)
), scaled AS (
    SELECT *, p_value * count(p_value) OVER () / count(p_value) OVER (ORDER BY p_value) AS bound FROM tails
), adjusted AS (
    SELECT *, min(bound) OVER (ORDER BY p_value DESC NULLS FIRST) AS q_value FROM scaled
)
SELECT feature, test_name, n_rows, statistic, if(statistic IS NULL, NULL, dof) AS dof, p_value, q_value,
    coalesce(q_value <= 0.05, false) AS selected
FROM adjusted
