SELECT 'registrations_' || wanted AS question, count(ID) AS answer
FROM unnest([2012, 2013, 2014]) AS years (wanted)
LEFT JOIN curate_customers ON year(Data_cadastro) = wanted
GROUP BY wanted
UNION ALL
SELECT 'store_13_' || replace(lower(wanted), '-', '_'), count(ID)
FROM unnest(['Graduacao', 'Mestrado', 'PhD', 'Pos-graduacao']) AS levels (wanted)
LEFT JOIN curate_customers ON Educacao = wanted AND ComprasEmLoja = 13
GROUP BY wanted
UNION ALL SELECT 'max_store_purchases', max(ComprasEmLoja) FROM curate_customers
UNION ALL SELECT 'max_site_purchases', max(ComprasPeloSite) FROM curate_customers
UNION ALL SELECT 'heavy_site_buyers', count(*) FROM heavy_site_buyers
UNION ALL SELECT 'heavy_site_40_to_80', count(*) FROM heavy_site_buyers
    WHERE AnoNascimento::INTEGER BETWEEN 1941 AND 1980
