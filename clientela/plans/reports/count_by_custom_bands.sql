WITH measured AS (
    SELECT *
    FROM (
        SELECT
            GastoTotal,
            AnoNascimento::DOUBLE AS year_birth,
            RendaFamiliar::DOUBLE AS income,
            Num_dias_ultima_compra::DOUBLE AS recency,
            GastoTotal::DOUBLE AS total_spend
        FROM curate_customers
    )
    UNPIVOT (value FOR measure IN (year_birth, income, recency, total_spend))
)
SELECT rule_id, scheme_name, band_label, count(value) AS Qtd, coalesce(sum(GastoTotal), 0)::BIGINT AS GastoTotal
FROM band_rules
LEFT JOIN measured
    ON measure = measure_name
    AND coalesce(value >= lower_bound AND NOT isnan(lower_bound), true)
    AND coalesce(value < upper_bound AND NOT isnan(upper_bound), true)
GROUP BY ALL
