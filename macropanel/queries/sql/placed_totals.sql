SELECT continent, country_name, year, sum(value ORDER BY row_id) AS gdp_usd
FROM clean_panel
WHERE continent IS NOT NULL AND country_name IS NOT NULL
GROUP BY continent, country_name, year
