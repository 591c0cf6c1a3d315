SELECT
    entry.key AS field_name,
    CASE
        WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN entry.type = 'VARCHAR' THEN 'string'
        ELSE lower(entry.type)
    END AS json_type,
    count(DISTINCT doc_key) AS n_docs
FROM valid_documents, LATERAL json_each(doc_json) AS entry
GROUP BY ALL
UNION ALL
SELECT NULL, 'broken', count(*) FROM raw_collection ANTI JOIN valid_documents USING (doc_key) HAVING count(*) > 0
