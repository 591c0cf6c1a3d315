SELECT * FROM typed_form(ingest_campaign_csv)
