SELECT dataset, outcome, count(*) AS row_count
FROM (
    SELECT 'cases_deaths' AS dataset,
           CASE WHEN continent IS DISTINCT FROM 'Europe' THEN 'other_continent'
                WHEN country_code IS NULL THEN 'no_code' ELSE 'kept' END AS outcome
    FROM cases_deaths
    UNION ALL
    SELECT 'hospital_admissions',
           CASE WHEN indicator IS NULL THEN 'no_indicator'
                WHEN label IS NULL AND indicator IN ('Weekly new hospital admissions per 100k',
                                                     'Weekly new ICU admissions per 100k')
                    THEN 'unknown_week'
                ELSE 'kept' END
    FROM hospital_admissions LEFT JOIN week_bounds ON label = year_week
    UNION ALL
    SELECT 'testing', CASE WHEN label IS NULL THEN 'unknown_week' ELSE 'kept' END
    FROM testing LEFT JOIN week_bounds ON label = year_week
    UNION ALL
    SELECT 'population_by_age',
           CASE WHEN code IN (SELECT country_code_2_digit FROM country_lookup) THEN 'kept'
                ELSE 'unknown_country' END
    FROM population_cells
)
GROUP BY dataset, outcome
