SELECT h.country, l.country_code_2_digit, l.country_code_3_digit, l.population,
       h.date AS reported_date, h.source,
       sum(value) FILTER (indicator = 'Daily hospital occupancy') AS hospital_occupancy_count,
       sum(value) FILTER (indicator = 'Daily ICU occupancy') AS icu_occupancy_count
FROM hospital_admissions h
LEFT JOIN country_lookup l ON l.country = h.country
WHERE indicator NOT IN ('Weekly new hospital admissions per 100k',
                        'Weekly new ICU admissions per 100k')
GROUP BY ALL
