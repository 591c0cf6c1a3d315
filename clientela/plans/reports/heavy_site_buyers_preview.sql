SELECT row_number() OVER ()::INTEGER AS row_no, *
FROM (SELECT * FROM heavy_site_buyers ORDER BY Educacao, COLUMNS(*) NULLS FIRST LIMIT 90)
