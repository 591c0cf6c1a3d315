SELECT * FROM curated_form(typed_file_rows)
