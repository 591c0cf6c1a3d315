SELECT
    FaixadeIdade,
    count(*) AS Qtd,
    count(*) FILTER (ComprasPeloSite > 10) AS n_heavy,
    max(ComprasPeloSite) AS max_site_purchases,
    count(*) FILTER (ComprasPeloSite = (SELECT max(ComprasPeloSite) FROM curate_customers)) AS n_at_record
FROM curate_customers
GROUP BY FaixadeIdade
