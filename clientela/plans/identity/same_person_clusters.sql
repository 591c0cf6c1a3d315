WITH RECURSIVE links AS (
    SELECT DISTINCT id, min(id) OVER (PARTITION BY field_name, rest) AS other
    FROM (SELECT unnest(ids) AS id, field_name, rest FROM profiles_with_a_gap)
), edges AS (
    SELECT id, other FROM links UNION SELECT other, id FROM links
), reached (id, origin) AS (
    SELECT id, id FROM links GROUP BY id HAVING min(other) = id
    UNION
    SELECT edges.other, origin FROM reached JOIN edges USING (id) WHERE edges.other > origin
)
SELECT id, person_id, count(*) OVER (PARTITION BY person_id) AS n_ids
FROM (SELECT id, min(origin) AS person_id FROM reached GROUP BY id)
