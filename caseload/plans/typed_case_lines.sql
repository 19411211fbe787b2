SELECT file_id, f[1] AS country, f[2] AS country_code, f[3] AS continent, f[5] AS indicator,
       CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN try_cast(f[6] AS INT) END
           AS daily_count,
       CASE WHEN regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND f[7] >= '0001'
            THEN try_cast(f[7] AS DATE) END AS day,
       f[9] AS source
FROM comma_fields
WHERE dataset = 'cases_deaths' AND line_no > 1
