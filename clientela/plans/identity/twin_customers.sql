SELECT first_id, last_id, Educacao, EstadoCivil, n_ids, n_rows, response_differs
FROM (
    SELECT
        * EXCLUDE (ID, Resposta, Status_civil),
        if(Status_civil IN ('Solteiro', 'Uniao_estavel', 'Casado', 'Divorciado', 'Viuvo'), Status_civil, 'Outros')
            AS EstadoCivil,
        min(ID) AS first_id,
        max(ID) AS last_id,
        count(DISTINCT ID) AS n_ids,
        count(*) AS n_rows,
        count(DISTINCT Resposta) > 1 AS response_differs
    FROM complete_typed_customers
    GROUP BY ALL
)
WHERE n_ids > 1
