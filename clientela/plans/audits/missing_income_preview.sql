SELECT row_number() OVER ()::INTEGER AS row_no, *
FROM (
    SELECT *
    FROM missing_income_rows
    ORDER BY Educacao NULLS FIRST, Ano_nascimento NULLS FIRST, COLUMNS(*) NULLS FIRST
    LIMIT 50
)
