SELECT file_id, generate_subscripts(string_split(line_text, chr(9)), 1)::INT AS column_no,
       unnest(string_split(line_text, chr(9))) AS column_name
FROM raw_lines JOIN raw_files USING (file_id)
WHERE dataset = 'population_by_age' AND line_no = 1 AND line_text <> ''
