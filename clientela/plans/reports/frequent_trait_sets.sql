WITH RECURSIVE held AS (
    SELECT row_no, response, trait
    FROM (SELECT row_number() OVER () AS row_no, * FROM complete_customers)
    UNPIVOT (value FOR trait IN (COLUMNS('home$|^mnt|^acceptedcmp|^complain')))
    WHERE CASE WHEN trait LIKE '%home' THEN value > 0 WHEN trait LIKE 'mnt%' THEN value >= 100 ELSE value = 1 END
), kinds AS (
    SELECT own, count(*) AS n, count(*) FILTER (response = 1) AS responders
    FROM (SELECT list(trait ORDER BY trait) AS own, response FROM held GROUP BY row_no, response)
    GROUP BY own
), subsets AS (
    SELECT *, []::VARCHAR[] AS chosen FROM kinds
    UNION ALL
    SELECT own, n, responders, list_append(chosen, trait)
    FROM (SELECT *, unnest(own) AS trait FROM subsets)
    WHERE trait > coalesce(chosen[-1], '')
)
SELECT
    array_to_string(chosen, ',') AS traits,
    len(chosen)::INTEGER AS n_traits,
    sum(n)::BIGINT AS Qtd,
    sum(responders)::BIGINT AS n_responders,
    n_responders / Qtd AS response_rate
FROM subsets
WHERE len(chosen) > 0
GROUP BY chosen
HAVING 100 * sum(n) >= (SELECT count(*) FROM complete_customers)
