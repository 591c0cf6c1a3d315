WITH sent AS (
    UNPIVOT (SELECT DISTINCT id, changed_at, update_id, COLUMNS('^mnt') FROM customer_updates WHERE id IS NOT NULL)
    ON COLUMNS('^mnt') INTO NAME product VALUE amount
), exported AS (
    UNPIVOT (SELECT id, max(COLUMNS('^mnt')) FROM campaign_customers GROUP BY id)
    ON COLUMNS('^mnt') INTO NAME product VALUE starting
), changes AS (
    SELECT *, amount::BIGINT - coalesce(lag(amount) OVER in_order, starting) AS change
    FROM sent
    LEFT JOIN exported USING (id, product)
    WINDOW in_order AS (PARTITION BY id, product ORDER BY changed_at, update_id)
)
SELECT
    changed_at::DATE AS change_day,
    product,
    coalesce(sum(change) FILTER (change > 0), 0)::BIGINT AS sales,
    coalesce(sum(change) FILTER (change < 0), 0)::BIGINT AS reductions,
    coalesce(sum(amount) FILTER (change IS NULL), 0)::BIGINT AS opening,
    count(DISTINCT id) FILTER (change > 0) AS n_buyers
FROM changes
GROUP BY ALL
