SELECT * FROM raw_form(readable_csv_texts)
