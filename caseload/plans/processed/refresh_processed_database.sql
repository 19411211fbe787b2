SELECT 'cases_deaths_delta' AS table_name, count(*) AS row_count,
       count(DISTINCT country) AS country_count,
       count(*) - count(country_code_3_digit) AS uncoded_rows
FROM process_cases_deaths
UNION ALL
SELECT 'daily_hospital_admissions_delta', count(*), count(DISTINCT country),
       count(*) - count(country_code_3_digit)
FROM process_hospital_daily
UNION ALL
SELECT 'weekly_hospital_admissions_delta', count(*), count(DISTINCT country),
       count(*) - count(country_code_3_digit)
FROM process_hospital_weekly
UNION ALL
SELECT 'testing_delta', count(*), count(DISTINCT country), count(*) - count(country_code_3_digit)
FROM process_testing
UNION ALL
SELECT 'population_delta', count(*), count(DISTINCT country),
       count(*) - count(country_code_3_digit)
FROM process_population
