SELECT l.country, l.country_code_2_digit, l.country_code_3_digit, l.population, p.* EXCLUDE (code)
FROM (
    SELECT code,
           sum(share) FILTER (band = 'PC_Y0_14') AS age_group_0_14,
           sum(share) FILTER (band = 'PC_Y25_49') AS age_group_25_49,
           sum(share) FILTER (band = 'PC_Y50_64') AS age_group_50_64,
           sum(share) FILTER (band = 'PC_Y65_79') AS age_group_65_79,
           sum(share) FILTER (band = 'PC_Y80_MAX') AS age_group_80_max
    FROM population_cells
    GROUP BY code
) p
JOIN country_lookup l ON l.country_code_2_digit = p.code
