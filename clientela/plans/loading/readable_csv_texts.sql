-- Each well-formed line with its readable values as text, dates year first.
SELECT
    file_name,
    list(
        CASE WHEN readable THEN if(declared = 'date', text[7:10] || text[3:6] || text[1:2], text) END ORDER BY place
    ) AS v
FROM csv_values
GROUP BY file_name, line_no
