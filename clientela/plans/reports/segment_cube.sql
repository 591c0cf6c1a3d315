SELECT
    coalesce(nullif(concat_ws(
        ',',
        if(grouping(Educacao) = 0, 'Educacao', NULL),
        if(grouping(EstadoCivil) = 0, 'EstadoCivil', NULL),
        if(grouping(FaixadeIdade) = 0, 'FaixadeIdade', NULL),
        if(grouping(FaixaSalarial) = 0, 'FaixaSalarial', NULL)
    ), ''), 'total') AS grouped_by,
    Educacao,
    EstadoCivil,
    FaixadeIdade,
    FaixaSalarial,
    count(*) AS Qtd,
    count(DISTINCT ID) AS n_ids,
    sum(GastoTotal)::BIGINT AS GastoTotal,
    sum(CampanhasAceitas)::BIGINT AS CampanhasAceitas,
    count(*) FILTER (Resposta = 1) AS n_responders
FROM curate_customers
GROUP BY CUBE (Educacao, EstadoCivil, FaixadeIdade, FaixaSalarial)
HAVING count(*) > 0
