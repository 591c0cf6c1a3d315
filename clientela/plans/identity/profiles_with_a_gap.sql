-- Each distinct profile once per column, with its ids, that column's value and the list of its other values.
WITH profiles AS (
    SELECT list(DISTINCT id) AS ids, * EXCLUDE (id, response) REPLACE (income + 0 AS income)
    FROM complete_customers
    GROUP BY ALL
), listed AS (
    SELECT
        ids,
        [UNPACK(COLUMNS(* EXCLUDE (ids))::VARCHAR)] AS cells,
        json_keys(to_json(struct_pack(*COLUMNS(* EXCLUDE (ids))))) AS names
    FROM profiles
)
SELECT ids, names[place] AS field_name, cells[place] AS value,
    md5(to_json(cells[:place - 1] || cells[place + 1:])) AS rest
FROM (SELECT *, generate_subscripts(cells, 1) AS place FROM listed)
