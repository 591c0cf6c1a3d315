WITH files AS (
    SELECT file_name, bool_or(line_no = 1 AND line_text IN (header, chr(65279) || header)) AS has_header
    FROM campaign_file_lines, (SELECT string_agg(field_name, ',' ORDER BY place) AS header FROM export_fields)
    GROUP BY file_name
), counts AS (
    SELECT file_name, count(*) AS accepted, count(*) - count(Income) AS missing FROM ingest_campaign_csv GROUP BY ALL
), curated AS (
    SELECT file_name, count(*) AS complete FROM curated_form(typed_file_rows) GROUP BY ALL
)
SELECT
    file_name,
    CASE
        WHEN NOT has_header THEN 'header'
        WHEN accepted IS NULL THEN 'empty'
        WHEN 50 * missing >= accepted THEN 'missing_income'
        ELSE 'passed'
    END AS verdict,
    coalesce(accepted, 0) AS n_rows,
    coalesce(missing, 0) AS n_missing,
    if(verdict = 'passed', coalesce(complete, 0), 0) AS n_published
FROM files
LEFT JOIN counts USING (file_name)
LEFT JOIN curated USING (file_name)
