SELECT country, older.share + oldest.share AS share_65_plus, deaths AS deaths_count,
       deaths::DOUBLE * 100000 / population AS deaths_per_100k,
       CASE WHEN cases > 0 THEN deaths / cases END AS fatality_ratio
FROM (
    SELECT country, sum(cases)::BIGINT AS cases, sum(deaths)::BIGINT AS deaths
    FROM daily_counts
    GROUP BY country
)
JOIN country_attributes a USING (country)
JOIN age_shares older ON older.code = a.code AND older.band = 'PC_Y65_79'
JOIN age_shares oldest ON oldest.code = a.code AND oldest.band = 'PC_Y80_MAX'
WHERE deaths IS NOT NULL AND population IS NOT NULL
