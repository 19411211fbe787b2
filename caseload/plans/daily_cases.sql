SELECT country, day, cases FROM daily_counts WHERE cases IS NOT NULL
