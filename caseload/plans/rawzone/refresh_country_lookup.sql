SELECT country, country_code_2_digit, country_code_3_digit, continent, population, created_date
FROM (
    SELECT f[1] AS country, f[2] AS country_code_2_digit, f[3] AS country_code_3_digit,
           f[4] AS continent,
           CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN try_cast(f[5] AS INT) END
               AS population,
           created_date, file_id, line_no
    FROM comma_fields
    WHERE dataset = 'country_lookup' AND line_no > 1
    UNION ALL BY NAME
    SELECT * FROM country_lookup
)
WHERE country IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY country
    ORDER BY created_date DESC NULLS LAST, file_id DESC, line_no DESC, population DESC NULLS LAST,
             country_code_2_digit NULLS LAST, country_code_3_digit NULLS LAST, continent NULLS LAST)
