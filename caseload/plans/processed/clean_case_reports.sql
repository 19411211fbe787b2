WITH repaired AS (
    SELECT *,
           (SELECT min(l.country) FROM country_lookup l
            WHERE lower(trim(l.country, ' ')) = lower(trim(r.country, ' '))
            HAVING count(DISTINCT l.country) = 1) AS proper_country,
           [c FOR c IN ['Africa', 'America', 'Asia', 'Europe', 'Oceania']
            IF lower(c) = lower(trim(continent, ' '))][1] AS proper_continent,
           [i FOR i IN ['confirmed cases', 'deaths'] IF i = lower(trim(indicator, ' '))][1]
               AS proper_indicator,
           CASE WHEN regexp_full_match(population, '[0-9]{1,3}(,[0-9]{3}){1,3}')
                THEN replace(population, ',', '')::BIGINT END AS grouped_population,
           CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                 AND date NOT LIKE '%/0000'
                THEN try_strptime(date, '%d/%m/%Y')::DATE END AS day_first
    FROM dated_case_reports r
), typed AS (
    SELECT *, coalesce(day, day_first) AS reported_date,
           CASE WHEN regexp_full_match(population, '[0-9]{1,12}') THEN population::BIGINT
                ELSE grouped_population END AS people,
           CASE WHEN regexp_full_match(
                    rate_14_day, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN rate_14_day::DOUBLE END AS rate
    FROM repaired
)
SELECT coalesce(proper_country, r.country) AS country, country_code,
       coalesce(proper_continent, r.continent) AS continent, people AS population,
       coalesce(proper_indicator, r.indicator) AS indicator, daily_count, reported_date,
       rate AS rate_14_day, source,
       nullif(concat_ws('; ',
           CASE WHEN people IS NULL THEN 'population=' || r.population END,
           CASE WHEN reported_date IS NULL THEN 'date=' || date END,
           CASE WHEN rate IS NULL THEN 'rate_14_day=' || r.rate_14_day END), '') AS unreadable,
       count(*) AS copies,
       nullif(concat_ws(',',
           CASE WHEN bool_or(proper_country <> r.country) THEN 'country' END,
           CASE WHEN bool_or(proper_continent <> r.continent) THEN 'continent' END,
           CASE WHEN bool_or(proper_indicator <> r.indicator) THEN 'indicator' END,
           CASE WHEN count(grouped_population) > 0 THEN 'population' END,
           CASE WHEN count(day_first) > 0 THEN 'date' END), '') AS repairs
FROM typed r
GROUP BY ALL
