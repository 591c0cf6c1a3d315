WITH winners AS (
    SELECT field_name, lower(trim(source_text, ' ')) AS folded, arg_max(target_text, entry_id) AS target_text
    FROM value_translations
    WHERE source_text IS NOT NULL AND target_text IS NOT NULL
    GROUP BY ALL
)
SELECT
    id,
    education,
    marital_status,
    coalesce(e.target_text, education) AS Educacao,
    coalesce(m.target_text, marital_status) AS Status_civil
FROM campaign_customers
LEFT JOIN winners e ON e.field_name = 'education' AND e.folded = lower(trim(education, ' '))
LEFT JOIN winners m ON m.field_name = 'marital_status' AND m.folded = lower(trim(marital_status, ' '))
