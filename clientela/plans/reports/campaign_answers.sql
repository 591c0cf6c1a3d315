-- A row per complete customer row and campaign.
SELECT row_no, income, campaign, flag = 1 AS accepted
FROM (SELECT row_number() OVER () AS row_no, * FROM complete_customers)
UNPIVOT (flag FOR campaign IN (COLUMNS('^(acceptedcmp|response)')))
