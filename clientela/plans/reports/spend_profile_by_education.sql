SELECT
    Educacao,
    measure_name,
    sum(GastoTotal)::BIGINT AS GastoTotal,
    sum(value)::BIGINT AS measure_sum,
    max(value) AS measure_max,
    min(value) AS measure_min,
    avg(value) AS measure_avg
FROM curate_customers
UNPIVOT (value FOR measure_name IN (COLUMNS('^(ValorGasto|ComprasComDesconto)')))
GROUP BY ALL
