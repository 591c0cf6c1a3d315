SELECT
    EstadoCivil,
    Educacao,
    row_number() OVER (PARTITION BY EstadoCivil, Educacao ORDER BY GastoTotal DESC, ID)::INTEGER AS place,
    ID,
    GastoTotal
FROM (SELECT EstadoCivil, Educacao, ID, max(GastoTotal) AS GastoTotal FROM curate_customers GROUP BY ALL)
QUALIFY place <= 10
