WITH measures AS ${passenger_measures}, edges AS (
    SELECT feature, list_transform(range(1, 10), lambda k: xs[k * (len(xs) - 1) // 10 + 1]) AS cuts
    FROM (SELECT feature, list(v ORDER BY v) FILTER (v + survived IS NOT NULL) AS xs FROM measures GROUP BY ALL)
), binned AS (
    SELECT *, if(v IS NULL, 0, 1 + len(list_filter(cuts, lambda cut: cut < v))) AS bin
    FROM measures JOIN edges USING (feature)
), weighted AS (
    SELECT passenger_id, feature, bin, coalesce(ln(
        nullif(sum(1 - survived) OVER own, 0) / sum(1 - survived) OVER everyone
        / nullif(sum(survived) OVER own, 0) * sum(survived) OVER everyone
    ), 0) AS woe
    FROM binned
    WINDOW own AS (PARTITION BY feature, bin), everyone AS (PARTITION BY feature)
)
FROM weighted PIVOT (max(bin) AS bin, max(woe) AS woe FOR feature IN ('age', 'fare'))
