SELECT Educacao, ComprasEmLoja, count(*) AS Qtd
FROM curate_customers
WHERE ComprasEmLoja = (SELECT max(ComprasEmLoja) FROM curate_customers)
GROUP BY ALL
