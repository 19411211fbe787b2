SELECT file_id, line_no, dataset, file_path, created_date,
       CASE WHEN created_date < TIMESTAMP '2021-04-01' THEN 1 ELSE 2 END AS load_run, line_text
FROM data_lines
