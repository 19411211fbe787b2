WITH keyed AS (
    SELECT 'country' AS key_column, country AS key_value, l AS whole_row FROM country_lookup l
    UNION ALL
    SELECT 'country_code_2_digit', country_code_2_digit, l FROM country_lookup l
), used AS (
    SELECT 'country' AS key_column, country AS key_value FROM report_countries
    UNION ALL
    SELECT 'country_code_2_digit', code FROM population_cells
)
SELECT key_column, key_value, count(*) AS lookup_rows, count(DISTINCT whole_row) AS distinct_rows,
       (SELECT count(*) FROM used u WHERE u.key_column = k.key_column AND u.key_value = k.key_value)
           AS affected_rows
FROM keyed k
WHERE key_value IS NOT NULL
GROUP BY key_column, key_value
HAVING count(*) > 1
