SELECT
    ID,
    FaixadeIdade,
    GastoTotal,
    row_number() OVER (PARTITION BY FaixadeIdade ORDER BY GastoTotal DESC, ID) AS NLinhas,
    dense_rank() OVER (PARTITION BY FaixadeIdade ORDER BY GastoTotal DESC) AS Ranking
FROM curate_customers
