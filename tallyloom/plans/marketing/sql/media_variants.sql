-- Every transformation of each medium per week. Adstocks follow their recursion literally.
WITH timed AS (
    SELECT * EXCLUDE (past),
        MAP {'tv': 6.4e-7, 'radio': 1.2e-5, 'paid_search': 5.5e-6, 'social': 5.8e-6}[variable] AS rate,
        list_reduce(past, lambda stock, v: v + 0.5 ^ (1 / 1) * stock) AS adstock_1,
        list_reduce(past, lambda stock, v: v + 0.5 ^ (1 / 2) * stock) AS adstock_2,
        list_reduce(past, lambda stock, v: v + 0.5 ^ (1 / 4) * stock) AS adstock_4,
        coalesce(past[-2], 0) AS lag_1, coalesce(past[-3], 0) AS lag_2, coalesce(past[-4], 0) AS lag_3
    FROM ${media_history}
)
SELECT *, round(quantile_cont(x, 0.9) OVER own, 2) AS alpha, alpha * (1 - exp(-rate * x)) AS s_curve,
    round(quantile_cont(adstock_2, 0.9) OVER own, 2) * (1 - exp(-rate * adstock_2)) AS s_adstock
FROM timed
WINDOW own AS (PARTITION BY market, variable)
