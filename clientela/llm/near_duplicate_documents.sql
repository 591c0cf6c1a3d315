-- Every two documents with a shingle in common are compared, and links are followed to the smallest id.
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[place:place + 3], ' ') FOR place IN range(1, greatest(len(words) - 2, 2))
    ]) AS shingle
    FROM worded
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT one.doc_id, another.doc_id AS other, count(*) AS n_shared
    FROM shingles AS one
    JOIN shingles AS another ON one.shingle = another.shingle AND one.doc_id != another.doc_id
    GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other
    FROM shared
    JOIN sizes AS one USING (doc_id)
    JOIN sizes AS another ON another.doc_id = other
    WHERE 100 * n_shared >= 85 * (one.n_shingles + another.n_shingles - n_shared)
), reached (doc_id, origin) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE other > origin
)
SELECT doc_id, n_shingles, component_id, (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
JOIN (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
