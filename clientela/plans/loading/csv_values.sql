-- Each field of each well-formed line, with its kind and whether its declared type can take it.
WITH kinds AS (
    SELECT
        file_name,
        line_no,
        export_fields.*,
        text,
        CASE
            WHEN text IS NULL THEN 'missing'
            WHEN regexp_full_match(text, ' *[+-]?[0-9]+ *') THEN 'integer'
            WHEN regexp_full_match(text, ' *[+-]?[0-9]+\.[0-9]+ *') THEN 'decimal'
            WHEN regexp_full_match(text, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND year(try_strptime(text, '%d-%m-%Y')) > 0
                THEN 'date'
            ELSE 'text'
        END AS kind
    FROM (SELECT file_name, line_no, unnest(fields) AS text, generate_subscripts(fields, 1) AS place FROM csv_records)
    JOIN export_fields USING (place)
)
SELECT *, kind = 'missing' OR CASE declared
    WHEN 'text' THEN true
    WHEN 'date' THEN kind = 'date'
    WHEN 'float' THEN kind IN ('integer', 'decimal') AND coalesce(isfinite(TRY_CAST(text AS FLOAT)), false)
    WHEN 'bigint' THEN kind = 'integer' AND TRY_CAST(text AS BIGINT) IS NOT NULL
    WHEN 'int' THEN kind = 'integer' AND TRY_CAST(text AS INTEGER) IS NOT NULL
    WHEN 'smallint' THEN kind = 'integer' AND TRY_CAST(text AS SMALLINT) IS NOT NULL
END AS readable
FROM kinds
