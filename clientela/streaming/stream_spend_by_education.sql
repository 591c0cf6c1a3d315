WITH typed AS (
    SELECT * FROM typed_form(latest_updates)
)
SELECT
    Educacao,
    count(*) AS Qtd,
    sum(GastoTotal)::BIGINT AS GastoTotal,
    sum(ValorGastoVinho)::BIGINT AS wine_sum,
    max(ValorGastoVinho) AS wine_max,
    min(ValorGastoVinho) AS wine_min,
    avg(ValorGastoVinho) AS wine_avg
FROM curated_form(typed)
GROUP BY ALL
