WITH marks AS (
    SELECT *, printf('\x{%x}', unicode(column_delimiter)) AS d,
              printf('\x{%x}', unicode(quote_char)) AS q,
              printf('\x{%x}', unicode(escape_char)) AS e
    FROM dataset_definitions
    WHERE len(column_names) > 0
), split AS (
    SELECT *,
           [CASE WHEN length(p) > 1 AND p[1] = quote_char AND p[-1] = quote_char
                 THEN p[2:-2] ELSE p END
            FOR p IN regexp_extract_all(
                column_delimiter || line_text,
                d || '(' || q || '(?:' || e || q || '|[^' || q || '])*' || q || '|[^' || d || ']*)',
                1)] AS f
    FROM data_lines JOIN marks USING (dataset)
), judged AS (
    SELECT *,
           [column_names[i] FOR i IN range(1, len(column_names) + 1) IF f[i] <> '' AND NOT
               CASE column_types[i]
                   WHEN 'int' THEN regexp_full_match(f[i], '[+-]?[0-9]+')
                       AND try_cast(f[i] AS INT) IS NOT NULL
                   WHEN 'double' THEN regexp_full_match(
                       f[i], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   WHEN 'date' THEN regexp_full_match(f[i], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       AND f[i] >= '0001' AND try_cast(f[i] AS DATE) IS NOT NULL
                   ELSE true END][1] AS misfit
    FROM split
)
SELECT file_id, line_no, dataset,
       CASE WHEN len(f) < len(column_names) THEN 'too_few_fields'
            WHEN len(f) > len(column_names) THEN 'too_many_fields'
            ELSE 'bad_value' END AS reason,
       CASE WHEN len(f) = len(column_names) THEN misfit END AS bad_column,
       line_text
FROM judged
WHERE len(f) <> len(column_names) OR misfit IS NOT NULL
