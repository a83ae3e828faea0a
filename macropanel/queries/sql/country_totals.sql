SELECT country_name, year, sum(value ORDER BY row_id) AS gdp_usd, count(*) AS observations
FROM clean_panel
WHERE continent IS DISTINCT FROM 'Global' AND country_name IS NOT NULL
GROUP BY country_name, year
