WITH split AS (
    SELECT *, if(row_number() OVER (ORDER BY week_start, market) <= 4 * count(*) OVER () // 5, 'train', 'test')
        AS data_split
    FROM (
        SELECT market, week_start, coalesce(COLUMNS('qty|tv|radio|search|social|price|coverage|holiday'), 0) AS '\0'
        FROM ${current_weeks}
    )
), scaled AS (
    SELECT market, week_start, name, min(v) FILTER (data_split = 'train') OVER (PARTITION BY name) AS low,
        max(v) FILTER (data_split = 'train') OVER (PARTITION BY name) AS high,
        (v - low) / if(high = low, 1, high - low) AS s
    FROM split UNPIVOT (v FOR name IN (tv, radio, paid_search, social, price, rival_price, coverage))
), logged AS (
    FROM (SELECT market, week_start, name, ln(if(s > -1, 1 + s, 1)) AS x FROM scaled)
    PIVOT (max(x) FOR name IN ('tv', 'radio', 'paid_search', 'social', 'price', 'rival_price', 'coverage'))
)
SELECT market, week_start, data_split, logged.* EXCLUDE (market, week_start), holiday,
    ln(if(pos_qty > -1, 1 + pos_qty, 1)) AS target
FROM split JOIN logged USING (market, week_start)
