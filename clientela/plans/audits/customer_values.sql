-- The export with a row per row and column. A missing value is null.
SELECT *
FROM (
    SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR
    FROM (SELECT * REPLACE (if(isnan(income), NULL, income + 0) AS income) FROM campaign_customers)
)
UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (row_no))))
