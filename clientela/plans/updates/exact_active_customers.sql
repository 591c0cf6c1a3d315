-- The true numbers of ids that changed on each day, in the 28 days up to it, and so far.
WITH changes AS (
    SELECT DISTINCT changed_at::DATE AS day, id FROM customer_updates WHERE id IS NOT NULL
)
SELECT
    change_day,
    count(DISTINCT id) FILTER (day = change_day) AS ids_day,
    count(DISTINCT id) FILTER (change_day - day < 28) AS ids_28_days,
    count(DISTINCT id) AS ids_so_far
FROM (SELECT DISTINCT day AS change_day FROM changes)
JOIN changes ON day <= change_day
GROUP BY change_day
