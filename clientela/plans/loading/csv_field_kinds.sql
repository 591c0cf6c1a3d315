WITH found AS (
    SELECT field_name, kind
    FROM csv_values
    JOIN csv_records USING (file_name, line_no)
    WHERE fields[1] IS DISTINCT FROM 'ID'
)
SELECT
    field_name,
    count(*) FILTER (kind = 'missing') AS n_missing,
    count(*) FILTER (kind = 'integer') AS n_integer,
    count(*) FILTER (kind = 'decimal') AS n_decimal,
    count(*) FILTER (kind = 'date') AS n_date,
    count(*) FILTER (kind = 'text') AS n_text,
    CASE count(kind) - n_missing
        WHEN 0 THEN 'empty'
        WHEN n_integer THEN 'integer'
        WHEN n_integer + n_decimal THEN 'decimal'
        WHEN n_date THEN 'date'
        ELSE 'text'
    END AS inferred_type
FROM export_fields
LEFT JOIN found USING (field_name)
GROUP BY field_name
