WITH inputs AS (FROM ${model_terms} WHERE term <> 'intercept'),
rules AS (
    SELECT term, lower(trim(coalesce(baseline_action, ''), ' ')) AS wish
    FROM baseline_rules QUALIFY rule_no = min(rule_no) OVER (PARTITION BY term)
), modes AS (
    SELECT term, first(x ORDER BY n DESC, x) AS commonest
    FROM (SELECT term, x, count(*) AS n FROM inputs GROUP BY ALL) GROUP BY term
)
SELECT term,
    CASE WHEN wish IS NULL THEN 'unlisted' WHEN wish = '' THEN 'blank'
        WHEN wish IN ('mean', 'max', 'min', 'median', 'mode', 'as is') THEN wish
        WHEN regexp_full_match(wish, '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN 'number' ELSE 'invalid' END AS action_kind,
    CASE action_kind WHEN 'blank' THEN 0 WHEN 'number' THEN try_cast(wish AS DOUBLE) WHEN 'mean' THEN avg(x)
        WHEN 'max' THEN max(x) WHEN 'min' THEN min(x) WHEN 'median' THEN median(x) WHEN 'mode' THEN commonest
    END AS baseline
FROM inputs JOIN modes USING (term) LEFT JOIN rules USING (term)
GROUP BY term, wish, commonest
