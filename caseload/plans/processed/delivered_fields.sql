-- The fields f of the lines that pass every check, with the origin that decides between two lines.
SELECT dataset, f, (created_date, file_id, line_no) AS origin
FROM comma_fields
SEMI JOIN (SELECT file_id FROM check_file_headers WHERE status = 'ok') USING (file_id)
ANTI JOIN find_redelivered_files USING (file_id)
ANTI JOIN quarantine_bad_lines USING (file_id, line_no)
WHERE line_no > 1
