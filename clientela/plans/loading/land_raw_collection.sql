SELECT * EXCLUDE (file_name) FROM ingest_campaign_csv
