WITH campaigns AS (
    SELECT lower(field_name) AS name FROM export_fields WHERE regexp_matches(field_name, '^(AcceptedCmp|Response)')
), answers AS (
    SELECT a.campaign AS campaign_a, b.campaign AS campaign_b, a.accepted AS first, b.accepted AS second
    FROM campaign_answers a
    JOIN campaign_answers b USING (row_no)
)
SELECT
    campaign_a,
    campaign_b,
    count(*) FILTER (first) AS n_a,
    count(*) FILTER (second) AS n_b,
    count(*) FILTER (first AND second) AS n_both,
    n_both / nullif(count(*) FILTER (first OR second), 0) AS overlap_share,
    n_both * count(*) / nullif(n_a * n_b, 0) AS lift
FROM (SELECT a.name AS campaign_a, b.name AS campaign_b FROM campaigns a JOIN campaigns b ON a.name < b.name)
LEFT JOIN answers USING (campaign_a, campaign_b)
GROUP BY campaign_a, campaign_b
