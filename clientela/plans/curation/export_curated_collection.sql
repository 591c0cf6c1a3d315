SELECT * REPLACE (strftime(Data_cadastro, '%Y-%m-%d') AS Data_cadastro) FROM curate_customers
