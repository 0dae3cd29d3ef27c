WITH labelled AS (SELECT * REPLACE (relatives::VARCHAR AS relatives) FROM passenger_list WHERE survived IN (0, 1)),
shares AS (
    SELECT feature, level_value,
        sum(1 - survived) / (SELECT greatest(sum(1 - survived), 1) FROM labelled) AS negative_share,
        sum(survived) / (SELECT greatest(sum(survived), 1) FROM labelled) AS positive_share
    FROM labelled
    UNPIVOT INCLUDE NULLS (level_value FOR feature IN (travel_class, sex, relatives, cabin, embarked, ticket))
    GROUP BY feature, level_value
)
SELECT *, ln(nullif(negative_share, 0) / nullif(positive_share, 0)) AS woe FROM shares
