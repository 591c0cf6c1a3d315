SELECT year(Data_cadastro)::INTEGER AS AnoCadastro, count(*) AS Qtd FROM curate_customers GROUP BY 1
