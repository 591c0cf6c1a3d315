SELECT * FROM curate_customers
