-- Every non-empty line, header included, with its fields as the list f; empty fields are null.
SELECT file_id, line_no, line_text, dataset, created_date,
       [nullif(CASE WHEN piece LIKE '"%"' THEN replace(piece[2:-2], '\"', '"') ELSE piece END, '')
        FOR piece IN regexp_extract_all(',' || line_text, ',("(?:\\"|[^"])*"|[^,]*)', 1)] AS f
FROM raw_lines JOIN raw_files USING (file_id)
WHERE line_text <> ''
