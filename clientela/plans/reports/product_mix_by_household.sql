WITH totals AS (
    SELECT kidhome > 0 AS has_kids, teenhome > 0 AS has_teens, product, count(*) AS Qtd, sum(amount)::BIGINT AS spend
    FROM complete_customers
    UNPIVOT (amount FOR product IN (COLUMNS('^mnt')))
    GROUP BY ALL
)
SELECT *, spend / Qtd AS mean_spend, 100 * spend / nullif(sum(spend) OVER (PARTITION BY has_kids, has_teens), 0) AS pct
FROM totals
