SELECT
    changed_at::DATE AS change_day,
    count(*) AS n_updates,
    count(*) FILTER (income IS NULL OR isnan(income)) AS n_missing,
    count(*) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS n_late,
    100 * n_missing / n_updates AS pct_missing,
    50 * n_missing >= n_updates AS alert
FROM (SELECT DISTINCT ON (update_id) * FROM customer_updates)
GROUP BY change_day
