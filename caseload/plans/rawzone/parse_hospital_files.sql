SELECT file_id, line_no, f[1] AS country, f[2] AS indicator,
       CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND f[3] >= '0001'
            THEN try_cast(f[3] AS DATE) END AS date,
       f[4] AS year_week,
       CASE WHEN regexp_full_match(f[5], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN f[5]::DOUBLE END AS value,
       f[6] AS source, f[7] AS url
FROM comma_fields
WHERE dataset = 'hospital_admissions' AND line_no > 1
