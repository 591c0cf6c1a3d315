SELECT * FROM curated_form(load_typed_customers)
