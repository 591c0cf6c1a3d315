SELECT file_name, line_no, if(fields IS NULL, 'shape', 'value') AS reason, bad_fields, line_text
FROM csv_records
LEFT JOIN (
    SELECT file_name, line_no, string_agg(field_name, ',' ORDER BY place) AS bad_fields
    FROM csv_values
    WHERE NOT readable
    GROUP BY ALL
) USING (file_name, line_no)
WHERE fields IS NULL OR bad_fields IS NOT NULL
