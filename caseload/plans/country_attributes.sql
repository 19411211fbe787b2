SELECT country, min(country_code_2_digit) AS code, min(continent) AS continent,
       max(population) FILTER (population > 0) AS population
FROM country_lookup
GROUP BY country
