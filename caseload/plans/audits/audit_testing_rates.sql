WITH counted AS (
    SELECT *, try_cast(tests_done AS DOUBLE) AS tests
    FROM testing
    WHERE regexp_full_match(tests_done, '[0-9]{1,12}')
)
SELECT *
FROM (
    SELECT country, year_week, testing_data_source, 'testing_rate' AS rate,
           testing_rate AS published, tests * 100000 / population AS computed
    FROM counted
    WHERE population > 0
    UNION ALL
    SELECT country, year_week, testing_data_source, 'positivity_rate',
           positivity_rate, new_cases::DOUBLE * 100 / tests
    FROM counted
    WHERE tests > 0
)
WHERE abs(published - computed) > 0.01
