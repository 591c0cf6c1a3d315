SELECT DISTINCT update_id, id, changed_at, twin_id, n_twins
FROM customer_updates
NATURAL JOIN (
    SELECT * EXCLUDE (id, response), min(id) AS twin_id, count(DISTINCT id) AS n_twins
    FROM complete_customers GROUP BY ALL
)
ANTI JOIN campaign_customers USING (id)
WHERE id IS NOT NULL AND response IS NOT NULL
