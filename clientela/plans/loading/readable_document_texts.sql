-- Each valid document with the values that have the right JSON type, as text.
WITH found AS (
    SELECT doc_key, unnest(range(1, 30)) AS place, doc_json FROM valid_documents
), described AS (
    SELECT
        doc_key,
        place,
        declared,
        json_type(doc_json, '/' || field_name) AS kind,
        doc_json ->> ('/' || field_name) AS text,
        left(if(kind = 'OBJECT', doc_json ->> ('/' || field_name || '/$date'), text), 10) AS day
    FROM found
    JOIN export_fields USING (place)
)
SELECT doc_key, list(CASE
    WHEN declared = 'text' THEN if(kind = 'VARCHAR', text, NULL)
    WHEN declared = 'date'
        THEN if(regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(TRY_CAST(day AS DATE)) > 0, day, NULL)
    WHEN declared = 'float' THEN if(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE'), text, NULL)
    WHEN kind NOT IN ('BIGINT', 'UBIGINT') THEN NULL
    WHEN declared = 'bigint' THEN TRY_CAST(text AS BIGINT)::VARCHAR
    WHEN declared = 'int' THEN TRY_CAST(text AS INTEGER)::VARCHAR
    WHEN declared = 'smallint' THEN TRY_CAST(text AS SMALLINT)::VARCHAR
END ORDER BY place) AS v
FROM described
GROUP BY doc_key
