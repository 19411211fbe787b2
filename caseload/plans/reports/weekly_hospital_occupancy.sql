SELECT country, d.year || '-W' || lpad(d.week_of_year, 2, '0') AS reported_year_week,
       count(hospital)::INT AS hospital_days, avg(hospital) AS mean_hospital,
       max(hospital) AS max_hospital,
       count(icu)::INT AS icu_days, avg(icu) AS mean_icu, max(icu) AS max_icu
FROM daily_beds b JOIN dim_date d ON d.date::DATE = b.day
GROUP BY ALL
