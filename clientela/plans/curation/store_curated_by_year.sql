SELECT
    year(Data_cadastro)::INTEGER AS AnoCadastro,
    count(*) AS Qtd,
    sum(GastoTotal)::BIGINT AS GastoTotal,
    min(Data_cadastro) AS first_day,
    max(Data_cadastro) AS last_day
FROM curate_customers
GROUP BY 1
