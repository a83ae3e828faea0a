SELECT continent, round_even(avg(value) * 100, 0) / 100 AS avg_gdp_usd
FROM clean_panel
WHERE year BETWEEN 2000 AND 2020 AND continent IS NOT NULL
GROUP BY continent
