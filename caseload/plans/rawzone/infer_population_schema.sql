WITH cells AS (
    SELECT file_id, column_no, column_name,
           nullif(string_split(line_text, chr(9))[column_no], '') AS v
    FROM population_headers LEFT JOIN data_lines USING (file_id)
)
SELECT file_id, column_no, column_name,
       CASE WHEN count(v) = 0 THEN 'string'
            WHEN count(v) = count(try_cast(v AS INT)) FILTER (regexp_full_match(v, '[+-]?[0-9]+'))
                THEN 'int'
            WHEN bool_and(regexp_full_match(
                v, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')) THEN 'double'
            ELSE 'string' END AS data_type,
       count(v) AS value_count
FROM cells
GROUP BY file_id, column_no, column_name
