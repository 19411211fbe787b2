WITH cases AS (
    SELECT * FROM (
        SELECT country, country_code, continent, population, indicator, daily_count, date, source,
               NULL AS origin
        FROM cases_deaths
        UNION ALL
        SELECT f[1], f[2], f[3], f[4], f[5], f[6]::INT, f[7], f[9], origin
        FROM delivered_fields WHERE dataset = 'cases_deaths')
    QUALIFY origin IS NOT DISTINCT FROM
        max(origin) OVER (PARTITION BY country, indicator, date, source)
), hospital AS (
    SELECT *, indicator IN ('Weekly new hospital admissions per 100k',
                            'Weekly new ICU admissions per 100k') AS is_weekly
    FROM (
        SELECT country, indicator, date, year_week, value, source, NULL AS origin
        FROM hospital_admissions
        UNION ALL
        SELECT f[1], f[2], f[3]::DATE, f[4], f[5]::DOUBLE, f[6], origin
        FROM delivered_fields WHERE dataset = 'hospital_admissions')
    QUALIFY origin IS NOT DISTINCT FROM
        max(origin) OVER (PARTITION BY country, indicator, date, source, year_week)
), tests AS (
    SELECT * FROM (
        SELECT country, year_week, new_cases, testing_data_source, NULL AS origin FROM testing
        UNION ALL
        SELECT f[1], f[3], f[4]::INT, f[9], origin FROM delivered_fields WHERE dataset = 'testing')
    QUALIFY origin IS NOT DISTINCT FROM
        max(origin) OVER (PARTITION BY country, year_week, testing_data_source)
), processed AS (
    SELECT 'process_cases_deaths' AS job_name, country, figure
    FROM (
        SELECT country, sum(daily_count) FILTER (indicator = 'confirmed cases')::DOUBLE AS figure
        FROM cases
        WHERE continent = 'Europe' AND country_code IS NOT NULL
        GROUP BY country, country_code, population, source, date)
    LEFT JOIN country_lookup USING (country)
    UNION ALL
    SELECT 'process_hospital_daily', country,
           sum(value) FILTER (indicator = 'Daily hospital occupancy')
    FROM hospital LEFT JOIN country_lookup USING (country)
    WHERE NOT is_weekly
    GROUP BY country, country_code_2_digit, country_code_3_digit, population, date, source
    UNION ALL
    SELECT 'process_hospital_weekly', country,
           sum(value) FILTER (indicator = 'Weekly new hospital admissions per 100k')
    FROM hospital JOIN week_bounds ON label = year_week LEFT JOIN country_lookup USING (country)
    WHERE is_weekly
    GROUP BY country, country_code_2_digit, country_code_3_digit, population, year_week, source
    UNION ALL
    SELECT 'process_testing', country, new_cases
    FROM tests JOIN week_bounds ON label = year_week LEFT JOIN country_lookup USING (country)
)
SELECT job_name, country, count(*) AS row_count, sum(figure) AS total FROM processed GROUP BY ALL
