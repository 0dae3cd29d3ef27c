WITH measures AS (FROM ${passenger_measures} WHERE survived IS NOT NULL),
ranges AS (
    SELECT feature, min(v) AS low, max(v) AS high, (avg(survived) > 0.5)::INT AS larger FROM measures GROUP BY ALL
), counts AS (
    SELECT feature, survived, least(1 + coalesce(floor(20 * (v - low) / nullif(high - low, 0)), 0), 20) AS bin_no,
        count(*) AS n
    FROM measures JOIN ranges USING (feature) WHERE v IS NOT NULL GROUP BY ALL
), bins AS (SELECT *, unnest(range(1, 21)) AS bin_no FROM (SELECT *, unnest([0, 1]) AS survived FROM ranges))
SELECT feature, survived, bins.bin_no, if(survived = larger, 'majority', 'minority') AS class_role,
    low + (bins.bin_no - 1) * (high - low) / 20 AS lower_edge, coalesce(n, 0) AS n_rows
FROM bins LEFT JOIN counts USING (feature, survived, bin_no)
