SELECT (row_number() OVER (
            ORDER BY country NULLS FIRST, date DESC NULLS LAST, indicator NULLS FIRST,
                     source NULLS FIRST, year_week NULLS FIRST, value NULLS FIRST))::INT AS row_no,
       country, indicator, date AS reported_date, year_week AS reported_year_week, value, source
FROM hospital_admissions
QUALIFY row_no <= 1000
