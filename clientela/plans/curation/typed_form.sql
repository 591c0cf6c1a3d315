-- Raw rows under their Portuguese names and values. Further columns come first, unchanged.
SELECT * EXCLUDE (z_costcontact, z_revenue) RENAME (
    id AS ID,
    year_birth AS Ano_nascimento,
    education AS Educacao,
    marital_status AS Status_civil,
    income AS Renda_familiar,
    kidhome AS Num_criancas,
    teenhome AS Num_adolescentes,
    dt_customer AS Data_cadastro,
    recency AS Num_dias_ultima_compra,
    mntwines AS ValorGastoVinho,
    mntfruits AS ValorGastoFrutas,
    mntmeatproducts AS ValorGastoCarne,
    mntfishproducts AS ValorGastoPeixe,
    mntsweetproducts AS ValorGastoDoces,
    mntgoldprods AS ValorGastoOuro,
    numdealspurchases AS ComprasComDesconto,
    numwebpurchases AS ComprasPeloSite,
    numcatalogpurchases AS ComprasPeloCatalogo,
    numstorepurchases AS ComprasEmLoja,
    numwebvisitsmonth AS VisitasSiteMes,
    acceptedcmp1 AS AceiteOferta1Cam,
    acceptedcmp2 AS AceiteOferta2Cam,
    acceptedcmp3 AS AceiteOferta3Cam,
    acceptedcmp4 AS AceiteOferta4Cam,
    acceptedcmp5 AS AceiteOferta5Cam,
    complain AS Reclamacao,
    response AS Resposta
)
FROM (
    SELECT * REPLACE (
        year_birth::VARCHAR AS year_birth,
        CASE education
            WHEN 'Graduation' THEN 'Graduacao'
            WHEN 'Master' THEN 'Mestrado'
            WHEN 'Basic' THEN 'Basico'
            WHEN '2n Cycle' THEN 'Pos-graduacao'
            ELSE education
        END AS education,
        CASE marital_status
            WHEN 'Single' THEN 'Solteiro'
            WHEN 'Together' THEN 'Uniao_estavel'
            WHEN 'Married' THEN 'Casado'
            WHEN 'Divorced' THEN 'Divorciado'
            WHEN 'Widow' THEN 'Viuvo'
            WHEN 'Alone' THEN 'Sozinho'
            ELSE marital_status
        END AS marital_status,
        CASE WHEN NOT isnan(income) THEN income END AS income
    )
    FROM argument
)
