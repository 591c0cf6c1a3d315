-- The complete ones of some typed rows, with the derived columns.
SELECT
    * EXCLUDE (AceiteOferta1Cam, AceiteOferta2Cam, AceiteOferta3Cam, AceiteOferta4Cam, AceiteOferta5Cam)
        RENAME (Ano_nascimento AS AnoNascimento, Status_civil AS EstadoCivil, Renda_familiar AS RendaFamiliar),
    AceiteOferta1Cam::INTEGER + AceiteOferta2Cam + AceiteOferta3Cam + AceiteOferta4Cam + AceiteOferta5Cam
        AS CampanhasAceitas,
    ValorGastoVinho::BIGINT + ValorGastoFrutas + ValorGastoCarne + ValorGastoPeixe + ValorGastoDoces + ValorGastoOuro
        AS GastoTotal,
    CASE
        WHEN Ano_nascimento::INTEGER BETWEEN 1891 AND 1920 THEN 'Mais de 100 anos'
        WHEN Ano_nascimento::INTEGER BETWEEN 1921 AND 1940 THEN 'Entre 80 e 100 anos'
        WHEN Ano_nascimento::INTEGER BETWEEN 1941 AND 1960 THEN 'Entre 60 e 80 anos'
        WHEN Ano_nascimento::INTEGER BETWEEN 1961 AND 1980 THEN 'Entre 40 e 60 anos'
        WHEN Ano_nascimento::INTEGER BETWEEN 1981 AND 1996 THEN 'Entre 20 e 40 anos'
    END AS FaixadeIdade,
    (SELECT label FROM income_bands WHERE Renda_familiar BETWEEN lowest AND highest) AS FaixaSalarial,
    CASE
        WHEN year(Data_cadastro) BETWEEN 2012 AND 2014
            THEN quarter(Data_cadastro) || 'º trimestre ' || year(Data_cadastro)
    END AS PeriodoCadastro
FROM (
    SELECT * REPLACE (
        if(Status_civil IN ('Solteiro', 'Uniao_estavel', 'Casado', 'Divorciado', 'Viuvo'), Status_civil, 'Outros')
            AS Status_civil
    )
    FROM argument
    WHERE COLUMNS(*) IS NOT NULL
)
