SELECT country, date AS reported_date, source, code AS country_code_2_digit,
       max(daily_count) FILTER (indicator = 'confirmed cases')::BIGINT AS cases_count,
       max(daily_count) FILTER (indicator = 'deaths')::BIGINT AS deaths_count,
       max(created_date) AS created_date
FROM (
    SELECT *
    FROM case_updates
    WHERE continent = 'Europe' AND country_code IS NOT NULL
      AND indicator IN ('confirmed cases', 'deaths')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY country, date, source, indicator ORDER BY created_date DESC, update_id DESC)
)
LEFT JOIN country_attributes USING (country)
GROUP BY ALL
