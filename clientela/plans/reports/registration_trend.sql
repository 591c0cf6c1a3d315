SELECT
    Data_cadastro,
    Qtd,
    running_total::BIGINT AS running_total,
    prior / 28 AS prior_mean,
    prior > 0 AND 28 * Qtd > 3 * prior AS is_spike
FROM (
    SELECT
        *,
        sum(Qtd) OVER (ORDER BY Data_cadastro) AS running_total,
        (
            SELECT coalesce(sum(Qtd), 0)
            FROM registrations_by_day earlier
            WHERE today.Data_cadastro - earlier.Data_cadastro BETWEEN 1 AND 28
        ) AS prior
    FROM registrations_by_day today
)
