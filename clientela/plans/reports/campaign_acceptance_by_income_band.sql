SELECT
    label AS FaixaSalarial,
    campaign,
    count(*) AS Qtd,
    count(*) FILTER (accepted) AS n_accepted,
    n_accepted / Qtd AS rate,
    rate / nullif(any_value(overall), 0) AS lift
FROM (SELECT *, avg(accepted::INTEGER) OVER (PARTITION BY campaign) AS overall FROM campaign_answers)
JOIN income_bands ON income BETWEEN lowest AND highest
GROUP BY label, campaign
