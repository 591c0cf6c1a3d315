SELECT
    ID,
    if(100 * count(*) OVER (PARTITION BY Educacao) < count(*) OVER (), 'Outros', Educacao) AS Educacao,
    if(100 * count(*) OVER (PARTITION BY Status_civil) < count(*) OVER (), 'Outros', Status_civil) AS Status_civil
FROM complete_typed_customers
