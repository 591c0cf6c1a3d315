SELECT summary_name, n_rows, coalesce(total, 0)::BIGINT AS control_total
FROM (
    SELECT 'count_by_income', count(*), sum(Qtd) FROM count_by_income
    UNION ALL SELECT 'count_by_education', count(*), sum(Qtd) FROM count_by_education
    UNION ALL SELECT 'count_by_status', count(*), sum(Qtd) FROM count_by_status
    UNION ALL SELECT 'count_by_birth_year', count(*), sum(Qtd) FROM count_by_birth_year
    UNION ALL SELECT 'count_by_age_band', count(*), sum(Qtd) FROM count_by_age_band
    UNION ALL SELECT 'count_by_income_band', count(*), sum(Qtd) FROM count_by_income_band
    UNION ALL SELECT 'registrations_by_day', count(*), sum(Qtd) FROM registrations_by_day
    UNION ALL SELECT 'registrations_by_quarter', count(*), sum(Qtd) FROM registrations_by_quarter
    UNION ALL SELECT 'campaigns_by_status_education', count(*), sum(CampanhasAceitas) FROM campaigns_by_status_education
    UNION ALL SELECT 'children_by_birth_year_education', count(*), sum(Num_criancas)
        FROM children_by_birth_year_education
    UNION ALL SELECT 'channel_totals_by_status', count(*), sum(ComprasEmLoja) FROM channel_totals_by_status
    UNION ALL SELECT 'spend_profile_by_education', count(*), sum(measure_sum) FROM spend_profile_by_education
) AS tables (summary_name, n_rows, total)
