SELECT old_band.label AS band_before, new_band.label AS band_after, count(*) AS n_ids
FROM (
    SELECT id, last(income ORDER BY changed_at, update_id) AS new_income
    FROM customer_updates
    WHERE id IS NOT NULL AND NOT isnan(income)
    GROUP BY id
)
LEFT JOIN (SELECT id, max(income) AS old_income FROM campaign_customers WHERE NOT isnan(income) GROUP BY id) USING (id)
LEFT JOIN income_bands old_band ON old_income BETWEEN old_band.lowest AND old_band.highest
JOIN income_bands new_band ON new_income BETWEEN new_band.lowest AND new_band.highest
GROUP BY ALL
