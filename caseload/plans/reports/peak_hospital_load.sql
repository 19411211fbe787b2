SELECT country, day AS peak_date, hospital AS peak_occupancy,
       CASE WHEN hospital > 0 THEN icu / hospital END AS icu_share,
       population, hospital * 100000 / population AS peak_per_100k
FROM daily_beds LEFT JOIN country_attributes USING (country)
WHERE hospital IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country ORDER BY hospital DESC, day) = 1
