SELECT t.country, l.country_code_2_digit, l.country_code_3_digit, t.year_week, t.new_cases,
       t.tests_done, t.population, t.testing_rate, t.positivity_rate,
       CASE WHEN regexp_full_match(t.testing_data_source,
                                   ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN t.testing_data_source::DOUBLE END AS testing_data_source,
       w.first_date AS reported_week_start_date, w.last_date AS reported_week_end_date
FROM testing t
JOIN week_bounds w ON w.label = t.year_week
LEFT JOIN country_lookup l ON l.country = t.country
