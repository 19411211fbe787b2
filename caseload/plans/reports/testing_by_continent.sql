SELECT a.continent, year_week, count(*) AS report_count, sum(t.new_cases)::BIGINT AS new_cases,
       sum(tests)::BIGINT AS tests_done,
       100 * sum(t.new_cases) / sum(tests) AS positivity_rate,
       100000 * sum(tests) / sum(t.population) AS testing_rate
FROM (SELECT *, try_cast(tests_done AS BIGINT) AS tests FROM testing) t
LEFT JOIN country_attributes a USING (country)
WHERE year_week IS NOT NULL AND t.new_cases IS NOT NULL AND t.population > 0
  AND regexp_full_match(t.tests_done, '[0-9]{1,12}') AND tests > 0
GROUP BY a.continent, year_week
