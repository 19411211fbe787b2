SELECT country, indicator, date AS reported_date, source, count(*) AS row_count,
       count(*) FILTER (copy_no = 1) AS distinct_rows, sum(daily_count)::BIGINT AS summed_count,
       sum(daily_count) FILTER (copy_no = 1)::BIGINT AS deduplicated_count
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY country, country_code, continent, population, indicator, daily_count, date,
                     rate_14_day, source) AS copy_no
    FROM cases_deaths
)
GROUP BY country, indicator, date, source
HAVING count(*) > 1
