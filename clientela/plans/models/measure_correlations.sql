WITH measures AS (
    SELECT lower(field_name) AS name FROM export_fields
    WHERE regexp_matches(field_name, '^Income|home$|^Recency|^Mnt|^Num')
), measured AS (
    SELECT *
    FROM (
        SELECT row_number() OVER () AS row_no, COLUMNS('^income|home$|^recency|^mnt|^num')::DOUBLE
        FROM complete_customers
        WHERE isfinite(income)
    )
    UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE (row_no))))
), paired AS (
    SELECT a.name AS field_a, b.name AS field_b, a.value AS x, b.value AS y
    FROM measured a
    JOIN measured b ON a.row_no = b.row_no AND a.name < b.name
)
SELECT
    field_a,
    field_b,
    count(x) AS n_rows,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM (SELECT a.name AS field_a, b.name AS field_b FROM measures a JOIN measures b ON a.name < b.name)
LEFT JOIN paired USING (field_a, field_b)
GROUP BY ALL
