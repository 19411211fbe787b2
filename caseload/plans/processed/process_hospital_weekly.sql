SELECT h.country, l.country_code_2_digit, l.country_code_3_digit, l.population,
       h.year_week AS reported_year_week, h.source,
       w.first_date AS reported_week_start_date, w.last_date AS reported_week_end_date,
       sum(value) FILTER (indicator = 'Weekly new hospital admissions per 100k')
           AS new_hospital_occupancy_count,
       sum(value) FILTER (indicator = 'Weekly new ICU admissions per 100k')
           AS new_ICU_occupancy_count
FROM hospital_admissions h
JOIN week_bounds w ON w.label = h.year_week
LEFT JOIN country_lookup l ON l.country = h.country
WHERE indicator IN ('Weekly new hospital admissions per 100k', 'Weekly new ICU admissions per 100k')
GROUP BY ALL
