SELECT country, date AS day,
       sum(value) FILTER (indicator = 'Daily hospital occupancy') AS hospital,
       sum(value) FILTER (indicator = 'Daily ICU occupancy') AS icu
FROM hospital_admissions
WHERE indicator IN ('Daily hospital occupancy', 'Daily ICU occupancy')
  AND country IS NOT NULL AND date IS NOT NULL AND isfinite(value)
GROUP BY country, date
