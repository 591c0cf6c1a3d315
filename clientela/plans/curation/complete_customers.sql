-- The export's rows that have all 27 analysed values.
SELECT * EXCLUDE (z_costcontact, z_revenue)
FROM campaign_customers
WHERE COLUMNS(* EXCLUDE (z_costcontact, z_revenue)) IS NOT NULL AND NOT isnan(income)
