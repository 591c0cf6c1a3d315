SELECT * FROM raw_form(readable_document_texts)
