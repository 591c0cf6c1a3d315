SELECT FaixadeIdade, count(*) AS Qtd, 100 * Qtd / sum(Qtd) OVER () AS pct
FROM curate_customers
GROUP BY FaixadeIdade
