SELECT week_start,
       (row_number() OVER (PARTITION BY week_start ORDER BY cases_per_100k DESC, country))::INT
           AS rank_no,
       country, population, cases_count, cases_per_100k
FROM (SELECT *, cases_count::DOUBLE * 100000 / population AS cases_per_100k FROM weekly_incidence)
QUALIFY rank_no <= 10
