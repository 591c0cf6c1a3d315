WITH donors AS (
    SELECT education, marital_status, income::DOUBLE AS income FROM campaign_customers WHERE isfinite(income)
), segments AS (
    SELECT education, marital_status, median(income) AS middle, count(*) AS n FROM donors GROUP BY ALL
)
SELECT
    id,
    c.education,
    c.marital_status,
    coalesce(middle, (SELECT median(income) FROM donors)) AS income_filled,
    if(n IS NULL, 'overall', 'segment') AS basis,
    coalesce(n, (SELECT count(*) FROM donors)) AS n_donors
FROM campaign_customers c
LEFT JOIN segments s
    ON c.education IS NOT DISTINCT FROM s.education AND c.marital_status IS NOT DISTINCT FROM s.marital_status
WHERE income IS NULL OR isnan(income)
