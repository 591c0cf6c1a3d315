SELECT min(id) AS id, * EXCLUDE (id, response), max(response) AS response, count(*) AS n_rows
FROM complete_customers
GROUP BY ALL
