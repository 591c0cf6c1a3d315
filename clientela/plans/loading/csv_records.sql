-- Each data line with its unquoted fields, missing ones as null. A line of the wrong shape has no list.
WITH unquoted AS (
    SELECT *, [
        if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
    ] AS texts
    FROM campaign_file_lines
    WHERE line_no > 1 AND trim(line_text, ' ') != ''
)
SELECT
    file_name,
    line_no,
    line_text,
    CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),){29}') THEN [
        if(regexp_full_match(text, '|NA|N/A|n/a|#N/A|#N/A N/A|#NA|<NA>|NULL|null|None|-?(NaN|nan|1\.#IND|1\.#QNAN)'),
            NULL, text)
        FOR text IN texts
    ] END AS fields
FROM unquoted
