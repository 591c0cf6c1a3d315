SELECT 'raw' AS stage, count(*) AS n_rows, 29 AS n_columns FROM campaign_customers
UNION ALL SELECT 'typed', count(*), 27 FROM load_typed_customers
UNION ALL SELECT 'missing_income', count(*), 27 FROM missing_income_rows
UNION ALL SELECT 'complete', count(*), 27 FROM complete_customers
UNION ALL SELECT 'curated', count(*), 27 FROM curate_customers
