-- The periods that each date of the panel or of the spend sheet belongs to.
SELECT day, unnest(['Monthly', 'Quarterly', 'Yearly', 'Overall']) AS period_level,
    unnest([year(day) || '-' || month(day), year(day) || '-Q' || quarter(day), year(day)::VARCHAR, 'Overall'])
        AS period_label
FROM (SELECT week_start AS day FROM mix_panel UNION SELECT spend_date FROM media_spend)
