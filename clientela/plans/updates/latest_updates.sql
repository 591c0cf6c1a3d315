-- Each customer's latest update.
SELECT * EXCLUDE (received_at) REPLACE (if(isnan(income), NULL, income) AS income)
FROM customer_updates
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1
