WITH RECURSIVE uses AS (
    SELECT country, country_code AS code FROM cases_deaths
    UNION SELECT country, country_code FROM testing
    UNION SELECT country, country_code_3_digit FROM country_lookup
), reach AS (
    SELECT DISTINCT country, country AS alias FROM uses WHERE country IS NOT NULL
    UNION
    SELECT reach.country, there.country
    FROM reach
    JOIN uses here ON here.country = reach.alias
    JOIN uses there ON there.code = here.code AND there.country IS NOT NULL
)
SELECT country, min(alias) AS group_name, count(*) AS name_count,
       min(alias) FILTER (alias IN (SELECT country FROM country_lookup)) AS lookup_country
FROM reach
GROUP BY country
