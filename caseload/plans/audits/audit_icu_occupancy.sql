SELECT country, source, date AS reported_date,
       sum(value) FILTER (indicator = 'Daily hospital occupancy') AS hospital_occupancy_count,
       sum(value) FILTER (indicator = 'Daily ICU occupancy') AS icu_occupancy_count,
       count(*) FILTER (indicator = 'Daily ICU occupancy') AS icu_reports
FROM hospital_admissions
WHERE country IS NOT NULL AND date IS NOT NULL AND isfinite(value)
GROUP BY country, source, date
HAVING icu_occupancy_count > hospital_occupancy_count
