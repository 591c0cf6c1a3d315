SELECT * FROM load_typed_customers WHERE COLUMNS(*) IS NOT NULL
