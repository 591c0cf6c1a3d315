SELECT AnoNascimento, count(*) AS Qtd FROM curate_customers GROUP BY ALL
