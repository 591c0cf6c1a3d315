WITH messages AS (
    SELECT DISTINCT id, changed_at, update_id, education, marital_status, if(isnan(income), NULL, income) AS income
    FROM customer_updates
    WHERE id IS NOT NULL
), compared AS (
    SELECT
        *,
        (1, education, marital_status, income) IS DISTINCT FROM
            lag((1, education, marital_status, income)) OVER (PARTITION BY id ORDER BY changed_at, update_id) AS starts
    FROM messages
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY id ORDER BY changed_at, update_id) AS version_no FROM compared
)
SELECT
    id,
    version_no,
    education,
    marital_status,
    income,
    min(changed_at) AS valid_from,
    lead(min(changed_at)) OVER (PARTITION BY id ORDER BY version_no) AS valid_to,
    count(*) AS n_updates
FROM numbered
GROUP BY id, version_no, education, marital_status, income
