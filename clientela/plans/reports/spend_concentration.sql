WITH placed AS (
    SELECT GastoTotal, 1 + 10 * (row_number() OVER (ORDER BY GastoTotal DESC) - 1) // count(*) OVER () AS decile
    FROM curate_customers
), deciles AS (
    SELECT
        decile::INTEGER AS decile,
        count(*) AS Qtd,
        min(GastoTotal) AS min_spend,
        max(GastoTotal) AS max_spend,
        sum(GastoTotal)::BIGINT AS spend
    FROM placed
    GROUP BY 1
)
SELECT *, 100 * sum(spend) OVER (ORDER BY decile) / nullif(sum(spend) OVER (), 0) AS running_pct FROM deciles
