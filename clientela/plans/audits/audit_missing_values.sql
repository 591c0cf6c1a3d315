SELECT field_name, n_missing, n_present FROM column_facts WHERE NOT starts_with(field_name, 'z_')
