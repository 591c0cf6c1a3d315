SELECT * REPLACE (if(isnan(income), NULL, income) AS income), NULL::BIGINT AS update_id
FROM campaign_customers
ANTI JOIN latest_updates USING (id)
UNION ALL
SELECT * EXCLUDE (update_id, changed_at), update_id FROM latest_updates
