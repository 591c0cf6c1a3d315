WITH merged AS (
    SELECT * EXCLUDE (update_id) FROM upsert_customer_updates
), typed AS (
    SELECT * FROM typed_form(merged)
)
SELECT * FROM curated_form(typed)
