SELECT Status_civil, count(*) AS Qtd, 100 * Qtd / sum(Qtd) OVER () AS pct
FROM complete_typed_customers
GROUP BY Status_civil
