WITH placed AS (
    SELECT
        ID AS id,
        Educacao,
        Renda_familiar AS income,
        row_number() OVER (PARTITION BY Educacao ORDER BY Renda_familiar) AS place,
        count(*) OVER (PARTITION BY Educacao) AS n
    FROM load_typed_customers
    WHERE isfinite(Renda_familiar)
), fenced AS (
    SELECT
        id,
        Educacao,
        income,
        max(income) FILTER (place = ceil(n / 4)) OVER (PARTITION BY Educacao) AS q1,
        max(income) FILTER (place = ceil(3 * n / 4)) OVER (PARTITION BY Educacao) AS q3
    FROM placed
)
SELECT *, if(income < q1, 'low', 'high') AS side
FROM fenced
WHERE greatest(q1::DOUBLE - income, income::DOUBLE - q3) > 1.5 * (q3::DOUBLE - q1)
