SELECT * FROM typed_form(campaign_customers)
