WITH versions AS (
    SELECT * REPLACE (if(isnan(income), NULL, income + 0) AS income), count(*) AS copies
    FROM campaign_customers
    WHERE id IN (SELECT id FROM campaign_customers GROUP BY id HAVING count(*) > 1)
    GROUP BY ALL
), disagreements AS (
    SELECT id, field_name
    FROM (SELECT id, COLUMNS(* EXCLUDE (id, copies))::VARCHAR FROM versions)
    UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (id))))
    GROUP BY id, field_name
    HAVING count(DISTINCT [value]) > 1
)
SELECT id, sum(copies)::BIGINT AS n_rows, count(*) AS n_versions, coalesce(any_value(names), '') AS differing_fields
FROM versions
LEFT JOIN (
    SELECT id, string_agg(field_name, ',' ORDER BY field_name) AS names FROM disagreements GROUP BY id
) USING (id)
GROUP BY id
