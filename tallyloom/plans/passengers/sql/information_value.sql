SELECT feature, count(level_value) AS n_levels, count(woe) FILTER (level_value IS NOT NULL) AS n_levels_used,
    coalesce(sum((negative_share - positive_share) * woe) FILTER (level_value IS NOT NULL), 0) AS information_value
FROM ${weight_of_evidence_levels}
GROUP BY ALL
