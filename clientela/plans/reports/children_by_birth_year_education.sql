SELECT
    AnoNascimento,
    Educacao,
    sum(Num_criancas)::BIGINT AS Num_criancas,
    sum(Num_adolescentes)::BIGINT AS Num_adolescentes
FROM curate_customers
GROUP BY ALL
