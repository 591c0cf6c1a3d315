SELECT DISTINCT CampanhasAceitas FROM curate_customers
