SELECT country, indicator, date, source, sum(daily_count)::BIGINT AS daily_count
FROM cases_deaths
GROUP BY ALL
