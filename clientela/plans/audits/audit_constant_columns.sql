SELECT field_name, n_distinct <= 1 AS is_constant, n_missing FROM column_facts
