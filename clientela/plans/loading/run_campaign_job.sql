SELECT 'rejected_lines' AS output_name, count(*) AS n_rows, NULL::BIGINT AS n_ids, NULL::BIGINT AS total_spend
FROM csv_records
WHERE fields IS NULL
UNION ALL
SELECT 'raw_collection', count(*), count(DISTINCT ID), coalesce(sum(list_sum([*COLUMNS('^Mnt')])), 0)::BIGINT
FROM land_raw_collection
UNION ALL
SELECT
    unnest(['curated_csv', 'curated_collection', 'marketing_view']),
    count(*),
    count(DISTINCT ID),
    coalesce(sum(GastoTotal), 0)::BIGINT
FROM curated_form(typed_file_rows)
