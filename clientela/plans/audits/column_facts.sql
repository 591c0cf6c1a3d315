-- Per column of the export, its missing, present and distinct values.
SELECT
    field_name,
    count(row_no) - count(value) AS n_missing,
    count(value) AS n_present,
    count(DISTINCT value) AS n_distinct
FROM (SELECT lower(field_name) AS field_name FROM export_fields)
LEFT JOIN customer_values USING (field_name)
GROUP BY field_name
