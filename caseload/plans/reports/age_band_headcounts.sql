SELECT code AS country_code, band AS age_group, max(population) AS population, share,
       max(population) * share / 100 AS people
FROM age_shares JOIN country_lookup ON country_code_2_digit = code
WHERE population > 0
GROUP BY code, band, share
