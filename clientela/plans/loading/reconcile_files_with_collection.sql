WITH documents AS (
    SELECT * EXCLUDE (doc_key) FROM read_raw_collection
), one_sided AS (
    (SELECT * FROM land_raw_collection EXCEPT SELECT * FROM documents)
    UNION ALL
    (SELECT * FROM documents EXCEPT SELECT * FROM land_raw_collection)
)
SELECT
    ID,
    CASE
        WHEN in_collection IS NULL THEN 'only_files'
        WHEN in_files IS NULL THEN 'only_collection'
        WHEN ID IN (SELECT ID FROM one_sided) THEN 'changed'
        ELSE 'same'
    END AS outcome,
    coalesce(in_files, 0) AS n_file_rows,
    coalesce(in_collection, 0) AS n_documents
FROM (SELECT ID, count(*) AS in_files FROM land_raw_collection GROUP BY ID)
FULL JOIN (SELECT ID, count(*) AS in_collection FROM documents GROUP BY ID) USING (ID)
WHERE ID IS NOT NULL
