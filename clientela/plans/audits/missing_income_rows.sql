SELECT * EXCLUDE (Renda_familiar) FROM load_typed_customers WHERE Renda_familiar IS NULL
