SELECT * REPLACE ('Outros' AS Status_civil)
FROM complete_typed_customers
WHERE Status_civil NOT IN ('Solteiro', 'Uniao_estavel', 'Casado', 'Divorciado', 'Viuvo')
