-- Places 1 to 8 of x are the drivers, and 9 is the target. Gauss-Jordan elimination solves each period's equations.
WITH RECURSIVE weeks AS (
    SELECT market, week_start, sold.pos_qty AS units,
        list_transform([f.tv, f.radio, f.paid_search, f.social, f.price, f.rival_price, f.coverage],
            lambda v: ln(1 + greatest(v, 0))) || [greatest(f.holiday, 0), ln(1 + sold.pos_qty)] AS x
    FROM ${panel_gap_fill} AS f JOIN ${current_weeks} AS sold USING (market, week_start)
    WHERE sold.pos_qty > 0
), periods AS (
    SELECT no::INT AS split_no, (SELECT max(week_start) FROM weeks) - 91 * (5 - no)::INT AS origin
    FROM range(1, 5) AS numbers(no)
), cells AS (
    SELECT split_no, market, week_start, i, x[i] AS v, avg(x[i]) OVER (PARTITION BY split_no, market, i) AS centre
    FROM (SELECT *, unnest(range(1, 10)) AS i FROM weeks) JOIN periods ON week_start <= origin
), eliminated AS (
    SELECT 1 AS k, split_no, a.i, b.i AS j, fsum((a.v - a.centre) * (b.v - b.centre)) AS v
    FROM cells AS a JOIN cells AS b USING (split_no, market, week_start)
    WHERE a.i < 9
    GROUP BY split_no, a.i, b.i
    UNION ALL
    SELECT k + 1, split_no, i, j, if(i = k, v / corner, v - in_row * in_column / corner)
    FROM (
        SELECT *, max(if(j = k, v, NULL)) OVER (PARTITION BY split_no, i) AS in_row,
            max(if(i = k, v, NULL)) OVER (PARTITION BY split_no, j) AS in_column,
            max(if(i = k AND j = k, v, NULL)) OVER (PARTITION BY split_no) AS corner
        FROM eliminated WHERE k < 9
    )
), predictions AS (
    SELECT split_no, units, exp(max(centre) FILTER (i = 9)) - 1 AS baseline,
        exp(max(centre) FILTER (i = 9) + sum(beta * (x[i] - centre))) - 1 AS y_pred
    FROM weeks JOIN periods ON week_start > origin AND week_start <= origin + 91
    LEFT JOIN (SELECT split_no, market, i, any_value(centre) AS centre FROM cells GROUP BY ALL) USING (split_no, market)
    LEFT JOIN (SELECT split_no, i, v AS beta FROM eliminated WHERE k = 9 AND j = 9) USING (split_no, i)
    GROUP BY split_no, market, week_start, units
)
SELECT split_no, concat(origin + 1, '/', origin + 91) AS held_out,
    (SELECT count(*) FROM weeks WHERE week_start <= origin) AS n_train,
    count(units) AS n_test, count(y_pred) AS n_scored,
    sqrt(avg((y_pred - units) ** 2)) AS rmse, avg(abs(y_pred - units)) AS mae,
    100 * sum(abs(y_pred - units)) / sum(units) FILTER (y_pred IS NOT NULL) AS wmape,
    100 * sum(abs(baseline - units)) / sum(units) FILTER (y_pred IS NOT NULL) AS baseline_wmape
FROM periods LEFT JOIN predictions USING (split_no)
GROUP BY split_no, origin
