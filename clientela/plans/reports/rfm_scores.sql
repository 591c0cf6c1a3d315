SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY GastoTotal) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT
        ID AS id,
        Num_dias_ultima_compra AS recency,
        ComprasPeloSite::INTEGER + ComprasPeloCatalogo + ComprasEmLoja AS purchases,
        GastoTotal
    FROM curate_customers
)
