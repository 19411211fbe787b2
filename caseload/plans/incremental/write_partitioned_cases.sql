SELECT strftime(day, '%Y-%m') AS report_month, country, indicator, count(*) AS row_count,
       sum(daily_count)::BIGINT AS total_count
FROM dated_case_reports
WHERE day BETWEEN DATE '2020-10-15' AND DATE '2020-12-15'
GROUP BY ALL
