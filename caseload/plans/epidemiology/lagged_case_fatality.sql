SELECT country, report_month, deaths_count, lagged_cases,
       CASE WHEN lagged_cases > 0 THEN deaths_count / lagged_cases END AS fatality_ratio
FROM (
    SELECT country, strftime(day, '%Y-%m') AS report_month, sum(deaths)::BIGINT AS deaths_count
    FROM daily_counts
    WHERE deaths IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (
    SELECT country, strftime(day + 14, '%Y-%m') AS report_month, sum(cases)::BIGINT AS lagged_cases
    FROM daily_cases
    GROUP BY ALL
) USING (country, report_month)
