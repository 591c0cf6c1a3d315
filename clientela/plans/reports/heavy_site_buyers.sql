SELECT * FROM curate_customers WHERE ComprasPeloSite > 10
