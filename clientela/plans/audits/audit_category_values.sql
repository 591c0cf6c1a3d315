WITH copied AS (
    SELECT education AS raw_education, marital_status AS raw_status, * FROM campaign_customers
), pairs AS (
    SELECT * FROM typed_form(copied)
)
SELECT 'education' AS field_name, raw_education AS raw_text, Educacao AS translated_text, count(*) AS Qtd
FROM pairs
GROUP BY ALL
UNION ALL
SELECT 'marital_status', raw_status, Status_civil, count(*) FROM pairs GROUP BY ALL
