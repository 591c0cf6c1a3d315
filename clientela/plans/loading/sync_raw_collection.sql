WITH wanted AS (
    SELECT line AS content, ID, row_number() OVER (PARTITION BY line) AS copy FROM land_raw_collection AS line
), held AS (
    SELECT content, doc_key, ID, row_number() OVER (PARTITION BY content ORDER BY doc_key) AS copy
    FROM (SELECT doc_key, ID, struct_pack(*COLUMNS(* EXCLUDE (doc_key))) AS content FROM read_raw_collection)
)
SELECT
    CASE WHEN held.copy IS NULL THEN 'inserted' WHEN wanted.copy IS NULL THEN 'deleted' ELSE 'kept' END AS action,
    doc_key,
    coalesce(held.ID, wanted.ID) AS ID
FROM held
FULL JOIN wanted ON held.content IS NOT DISTINCT FROM wanted.content AND held.copy = wanted.copy
UNION ALL
SELECT 'deleted', doc_key, NULL FROM raw_collection ANTI JOIN held USING (doc_key)
