SELECT CASE WHEN indicator IS NULL THEN 'reject'
            WHEN indicator IN ('Weekly new hospital admissions per 100k',
                               'Weekly new ICU admissions per 100k') THEN 'weekly'
            ELSE 'daily' END AS branch,
       country, indicator, date AS reported_date, year_week AS reported_year_week, value, source
FROM hospital_admissions
