SELECT 'cases_deaths' AS dataset, country FROM cases_deaths
UNION ALL SELECT 'hospital_admissions', country FROM hospital_admissions
UNION ALL SELECT 'testing', country FROM testing
