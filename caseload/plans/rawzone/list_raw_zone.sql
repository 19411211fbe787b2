SELECT file_path, dataset, regexp_extract(file_path, '[^/]*$') AS file_name,
       coalesce(sum(strlen(line_text) + 1), 0)::BIGINT AS size_bytes,
       count(line_no) AS line_count, created_date AS modified_at,
       coalesce(starts_with(file_path, container || '/' || folder_path || '/'), false) AS in_place
FROM raw_files
LEFT JOIN raw_lines USING (file_id)
LEFT JOIN dataset_definitions USING (dataset)
GROUP BY ALL
