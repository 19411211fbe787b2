SELECT file_id, line_no, line_text, dataset, file_path, created_date
FROM raw_lines JOIN raw_files USING (file_id)
WHERE line_no > 1 AND line_text <> ''
