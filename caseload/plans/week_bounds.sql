SELECT year || '-W' || lpad(week_of_year, 2, '0') AS label,
       min(date) AS first_date, max(date) AS last_date
FROM dim_date
GROUP BY label
