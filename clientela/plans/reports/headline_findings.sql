SELECT finding,
    row_number() OVER (PARTITION BY finding ORDER BY amount DESC, group_label)::INTEGER AS place, group_label,
    amount::BIGINT AS amount
FROM (
    SELECT 'customers_by_education', Educacao, count(*) FROM curate_customers GROUP BY 2
    UNION ALL
    SELECT 'customers_by_status', EstadoCivil, count(*) FROM curate_customers GROUP BY 2
    UNION ALL
    SELECT 'customers_by_age_band', FaixadeIdade, count(*) FROM curate_customers
    WHERE FaixadeIdade IS NOT NULL GROUP BY 2
    UNION ALL
    SELECT 'children_by_education', Educacao, sum(Num_criancas::INTEGER + Num_adolescentes)
    FROM curate_customers GROUP BY 2
    UNION ALL
    SELECT 'spend_by_education', Educacao, sum(GastoTotal) FROM curate_customers GROUP BY 2
    UNION ALL
    SELECT 'campaigns_by_status', EstadoCivil, sum(CampanhasAceitas) FROM curate_customers GROUP BY 2
) AS amounts (finding, group_label, amount)
QUALIFY place <= 2
