SELECT missing_fields, n_fields, count(*) AS Qtd, 100 * Qtd / (SELECT count(*) FROM campaign_customers) AS pct
FROM (
    SELECT string_agg(field_name, ',' ORDER BY field_name) AS missing_fields, count(*)::INTEGER AS n_fields
    FROM customer_values
    WHERE value IS NULL AND NOT starts_with(field_name, 'z_')
    GROUP BY row_no
)
GROUP BY missing_fields, n_fields
