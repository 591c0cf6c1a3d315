WITH delivered AS (
    SELECT date_trunc('month', received_at)::DATE AS delivery_month, 1 AS is_new, *
    FROM customer_updates
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY delivery_month, id ORDER BY changed_at DESC, update_id DESC) = 1
), records AS (
    SELECT * EXCLUDE (update_id, changed_at, received_at, id, z_costcontact, z_revenue)
        REPLACE (if(isnan(income), NULL, income) AS income, dt_customer - DATE '1970-01-01' AS dt_customer)
    FROM (
        FROM delivered
        UNION ALL BY NAME
        SELECT *, 0 AS is_new FROM campaign_customers, (SELECT DISTINCT delivery_month FROM delivered)
    )
), cells AS (
    FROM (SELECT delivery_month, is_new, COLUMNS(* EXCLUDE (delivery_month, is_new))::VARCHAR FROM records)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (delivery_month, is_new))))
), counts AS (
    SELECT delivery_month, field_name, field_name IN ('education', 'marital_status') AS is_text,
        if(is_text, cell, NULL) AS word, if(is_text, NULL, try_cast(cell AS DOUBLE) + 0) AS number,
        count(cell) FILTER (is_new = 0) AS old, count(cell) FILTER (is_new = 1) AS new
    FROM cells
    GROUP BY ALL
), gaps AS (
    SELECT *, abs(old / sum(old) OVER field - new / sum(new) OVER field) AS at_value,
        abs(sum(old) OVER so_far / sum(old) OVER field - sum(new) OVER so_far / sum(new) OVER field) AS up_to_value
    FROM counts
    WINDOW field AS (PARTITION BY delivery_month, field_name), so_far AS (field ORDER BY number)
)
SELECT delivery_month, field_name, sum(old)::BIGINT AS n_baseline, sum(new)::BIGINT AS n_delivery,
    CASE WHEN n_baseline > 0 AND n_delivery > 0 THEN if(is_text, sum(at_value) / 2, max(up_to_value)) END AS drift
FROM gaps
GROUP BY delivery_month, field_name, is_text
