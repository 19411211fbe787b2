SELECT c.*, b.day AS occupancy_date, b.hospital AS hospital_occupancy_count
FROM (
    SELECT country, max(day) AS latest_date, arg_max(cases, day) AS latest_cases,
           sum(cases)::BIGINT AS total_cases
    FROM daily_cases
    GROUP BY country
) c
ASOF LEFT JOIN (SELECT * FROM daily_beds WHERE hospital IS NOT NULL) b
    ON b.country = c.country AND c.latest_date >= b.day
