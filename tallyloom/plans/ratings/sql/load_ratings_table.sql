SELECT channel, air_date, channel_slot, title, genre,
    CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND release_date NOT LIKE '0000%'
        THEN try_cast(release_date AS DATE) END AS release_date,
    duration, tvr
FROM ${airings}
