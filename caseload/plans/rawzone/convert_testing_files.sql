WITH headers AS (
    SELECT file_id,
           [translate(n, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            FOR n IN f] AS h
    FROM comma_fields
    WHERE line_no = 1
), texts AS (
    SELECT file_id, line_no,
           f[list_position(h, 'country')] AS country,
           f[list_position(h, 'country_code')] AS country_code,
           f[list_position(h, 'year_week')] AS year_week,
           f[list_position(h, 'new_cases')] AS cases_text,
           f[list_position(h, 'tests_done')] AS tests_done,
           f[list_position(h, 'population')] AS people_text,
           f[list_position(h, 'testing_rate')] AS rate_text,
           f[list_position(h, 'positivity_rate')] AS positive_text,
           f[list_position(h, 'testing_data_source')] AS testing_data_source
    FROM comma_fields LEFT JOIN headers USING (file_id)
    WHERE dataset = 'testing' AND line_no > 1
)
SELECT file_id, line_no, country, country_code, year_week,
       CASE WHEN regexp_full_match(cases_text, '[+-]?[0-9]+')
            THEN try_cast(cases_text AS INT) END AS new_cases,
       tests_done,
       CASE WHEN regexp_full_match(people_text, '[+-]?[0-9]+')
            THEN try_cast(people_text AS INT) END AS population,
       CASE WHEN regexp_full_match(rate_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN rate_text::DOUBLE END AS testing_rate,
       CASE WHEN regexp_full_match(positive_text,
                                   '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN positive_text::DOUBLE END AS positivity_rate,
       testing_data_source,
       nullif(concat_ws(',',
           CASE WHEN cases_text IS NOT NULL AND new_cases IS NULL THEN 'new_cases' END,
           CASE WHEN people_text IS NOT NULL AND population IS NULL THEN 'population' END,
           CASE WHEN rate_text IS NOT NULL AND testing_rate IS NULL THEN 'testing_rate' END,
           CASE WHEN positive_text IS NOT NULL AND positivity_rate IS NULL
                THEN 'positivity_rate' END), '') AS failed_columns
FROM texts
