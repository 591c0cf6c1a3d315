WITH measured AS (
    SELECT field_name, is_kept, CASE WHEN isfinite(value::FLOAT) THEN
        if(field_name = 'income', value::FLOAT::DOUBLE, value::DOUBLE)
    END AS x
    FROM customer_values
    JOIN (
        SELECT row_no, count(value) = 27 AS is_kept FROM customer_values WHERE field_name NOT LIKE 'z%' GROUP BY row_no
    ) USING (row_no)
    WHERE regexp_matches(field_name, '^income|home$|^recency|^mnt|^num')
)
SELECT
    field_name,
    count(x) FILTER (is_kept) AS n_kept,
    count(x) FILTER (NOT is_kept) AS n_dropped,
    favg(x) FILTER (is_kept) AS mean_kept,
    favg(x) FILTER (NOT is_kept) AS mean_dropped,
    (mean_dropped - mean_kept) / nullif(stddev_pop(x) FILTER (is_kept), 0) AS shift
FROM measured
GROUP BY field_name
