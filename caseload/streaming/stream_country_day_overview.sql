WITH standing_cases AS (
    SELECT country, day, daily_count
    FROM dated_case_updates
    WHERE indicator = 'confirmed cases' AND country IS NOT NULL AND day IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY country, source, day ORDER BY created_date DESC, update_id DESC)
)
SELECT country, day AS reported_date, cases_count, hospital_occupancy_count
FROM (
    SELECT country, day, sum(daily_count)::BIGINT AS cases_count FROM standing_cases GROUP BY ALL
)
FULL JOIN (
    SELECT country, day, sum(value) AS hospital_occupancy_count FROM standing_occupancy GROUP BY ALL
) USING (country, day)
