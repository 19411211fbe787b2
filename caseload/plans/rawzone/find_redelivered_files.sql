WITH contents AS (
    SELECT file_id, count(*) AS line_count,
           string_agg(line_no || ':' || line_text, chr(10) ORDER BY line_no) AS content
    FROM raw_lines
    GROUP BY file_id
)
SELECT file_id, dataset,
       first(file_id) OVER (PARTITION BY dataset, content ORDER BY created_date, file_id)
           AS original_file_id,
       line_count
FROM raw_files JOIN contents USING (file_id)
QUALIFY file_id <> original_file_id
