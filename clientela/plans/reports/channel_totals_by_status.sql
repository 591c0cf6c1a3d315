SELECT
    EstadoCivil,
    sum(ComprasPeloSite)::BIGINT AS ComprasPeloSite,
    sum(ComprasPeloCatalogo)::BIGINT AS ComprasPeloCatalogo,
    sum(ComprasEmLoja)::BIGINT AS ComprasEmLoja,
    sum(VisitasSiteMes)::BIGINT AS QtdVisitas
FROM curate_customers
GROUP BY ALL
