WITH measures AS ${labelled_measures}, edges AS (
    SELECT feature, list_transform(range(1, 10), lambda k: xs[k * (len(xs) - 1) // 10 + 1]) AS cuts
    FROM (SELECT feature, list(v ORDER BY v) FILTER (v IS NOT NULL) AS xs FROM measures GROUP BY ALL)
), deciles AS (
    SELECT feature, decile, min(v) AS low, max(v) AS high, count(*) AS n, sum(survived) AS ones
    FROM (
        SELECT *, if(v IS NULL, 0, 1 + len(list_filter(cuts, lambda cut: cut < v))) AS decile
        FROM measures JOIN edges USING (feature)
    )
    GROUP BY ALL
), runs AS (
    SELECT feature, a.decile AS head, b.decile AS tail, sum(b.ones) OVER so_far / sum(b.n) OVER so_far AS rate
    FROM deciles a JOIN deciles b USING (feature)
    WHERE a.decile BETWEEN 1 AND b.decile
    WINDOW so_far AS (PARTITION BY feature, a.decile ORDER BY b.decile)
), fitted AS (
    -- Of the runs around a decile, its rising fit is the highest over their heads of the lowest over their tails.
    SELECT feature, way, decile, way * max(lowest) AS rate
    FROM (
        SELECT feature, way, decile, head, min(way * rate) AS lowest
        FROM (SELECT *, unnest([1, -1]) AS way FROM deciles) JOIN runs USING (feature)
        WHERE decile BETWEEN head AND tail
        GROUP BY ALL
    )
    GROUP BY feature, way, decile
), better AS (
    -- The squared error falls by as much as the fitted rates' squares rise.
    SELECT feature, if(sum(way * n * rate * rate) < -1e-9, -1, 1) AS way
    FROM deciles LEFT JOIN fitted USING (feature, decile)
    GROUP BY feature
), merged AS (
    SELECT feature, way, rate, min(low) AS min_value, max(high) AS max_value,
        sum(n - ones)::BIGINT AS n_negative, sum(ones)::BIGINT AS n_positive
    FROM deciles JOIN better USING (feature) LEFT JOIN fitted USING (feature, way, decile)
    GROUP BY feature, way, rate
)
SELECT feature, (count(rate) OVER (PARTITION BY feature ORDER BY min_value NULLS FIRST))::INT AS bin_no,
    if(way = 1, 'rising', 'falling') AS direction, min_value, max_value, n_negative, n_positive,
    ln(nullif(n_negative, 0) / sum(n_negative) OVER own / nullif(n_positive, 0) * sum(n_positive) OVER own) AS woe
FROM merged
WINDOW own AS (PARTITION BY feature)
