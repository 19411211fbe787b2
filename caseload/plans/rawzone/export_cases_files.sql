SELECT country, day::VARCHAR AS reported_date, source, code AS country_code_2_digit,
       (sum(daily_count) FILTER (indicator = 'confirmed cases'))::VARCHAR AS cases_count,
       (sum(daily_count) FILTER (indicator = 'deaths'))::VARCHAR AS deaths_count
FROM typed_case_lines c LEFT JOIN country_attributes USING (country)
WHERE c.continent = 'Europe' AND country_code IS NOT NULL
  AND day IS NOT NULL AND daily_count IS NOT NULL
GROUP BY ALL
