SELECT country, year_week, daily_feed_cases, testing_feed_cases,
       testing_feed_cases - daily_feed_cases AS difference,
       CASE WHEN testing_feed_cases IS NULL THEN 'daily_only'
            WHEN daily_feed_cases IS NULL THEN 'testing_only'
            WHEN difference = 0 THEN 'equal' ELSE 'different' END AS status
FROM (
    SELECT country, strftime(day, '%G-W%V') AS year_week, sum(cases)::BIGINT AS daily_feed_cases
    FROM daily_cases
    GROUP BY ALL
)
FULL JOIN (
    SELECT country, year_week, sum(new_cases)::BIGINT AS testing_feed_cases
    FROM testing
    WHERE country IS NOT NULL AND year_week IS NOT NULL AND new_cases IS NOT NULL
    GROUP BY ALL
) USING (country, year_week)
