WITH shapes AS (
    SELECT column_name, count(d) AS n_values,
        if(min(d) < max(d), avg(d ^ 3) / avg(d ^ 2) ^ 1.5, NULL) AS skewness,
        if(min(d) < max(d), avg(d ^ 4) / avg(d ^ 2) ^ 2 - 3, NULL) AS excess_kurtosis
    FROM (SELECT column_name, v - avg(v) OVER (PARTITION BY column_name) AS d FROM ${block_values})
    GROUP BY ALL
)
SELECT *, n_values / 6 * (skewness ^ 2 + excess_kurtosis ^ 2 / 4) AS jarque_bera,
    row_number() OVER (ORDER BY jarque_bera NULLS LAST, column_name) AS place
FROM shapes
