SELECT country, source, date AS day, value
FROM hospital_updates
WHERE indicator = 'Daily hospital occupancy' AND country IS NOT NULL AND date IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY country, source, date ORDER BY created_date DESC, update_id DESC)
