WITH cells AS (
    SELECT file_id, line_no, column_no, column_name,
           string_split(string_split(line_text, chr(9))[1], ',') AS pieces,
           string_split(line_text, chr(9))[column_no] AS cell
    FROM population_headers JOIN data_lines USING (file_id)
    WHERE column_no > 1 AND regexp_full_match(column_name, ' *[0-9]{4} *')
)
SELECT file_id, line_no, column_no, try_cast(column_name AS INT) AS year,
       nullif(pieces[1], '') AS age_group, nullif(pieces[2], '') AS country_code,
       try_cast(regexp_extract(cell, '^ *(-?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) AS share,
       nullif(trim(regexp_replace(cell, '^ *(-?[0-9]+(\.[0-9]+)?|:)', ''), ' '), '') AS flag
FROM cells
