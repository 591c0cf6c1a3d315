WITH households AS (
    SELECT *, Num_criancas::BIGINT + Num_adolescentes AS children FROM curate_customers
), observations (finding, group_label, stratum, measure) AS (
    SELECT 'children_by_education', Educacao, FaixadeIdade, children FROM households
    UNION ALL
    SELECT 'spend_by_education', Educacao, children::VARCHAR, GastoTotal FROM households
    UNION ALL
    SELECT 'campaigns_by_status', EstadoCivil, Educacao, CampanhasAceitas FROM households
), compared AS (
    SELECT *, count(*) OVER alike AS n, avg(measure) OVER alike AS a, var_pop(measure) OVER alike AS v,
        count(*) OVER (PARTITION BY finding, stratum, group_label) AS m
    FROM observations
    WINDOW alike AS (PARTITION BY finding, stratum)
)
SELECT finding, group_label, count(*) AS Qtd, sum(measure)::BIGINT AS amount, fsum(a) AS expected_amount,
    (amount - expected_amount) / sqrt(nullif(sum(v * (n - m) / (n - 1)) FILTER (n > 1), 0)) AS z_score
FROM compared
GROUP BY finding, group_label
