SELECT * FROM raw_collection WHERE CASE WHEN json_valid(doc_json) THEN json_type(doc_json) = 'OBJECT' END
