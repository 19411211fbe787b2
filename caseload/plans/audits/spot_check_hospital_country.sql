SELECT date AS reported_date, source, count(*) AS report_rows,
       sum(value) FILTER (indicator = 'Daily hospital occupancy') AS hospital_occupancy_count,
       sum(value) FILTER (indicator = 'Daily ICU occupancy') AS icu_occupancy_count
FROM hospital_admissions
WHERE country = 'Austria'
  AND indicator NOT IN ('Weekly new hospital admissions per 100k',
                        'Weekly new ICU admissions per 100k')
GROUP BY date, source
