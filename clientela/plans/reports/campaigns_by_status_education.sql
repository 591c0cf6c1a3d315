SELECT EstadoCivil, Educacao, sum(CampanhasAceitas)::BIGINT AS CampanhasAceitas FROM curate_customers GROUP BY ALL
