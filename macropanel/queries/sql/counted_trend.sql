SELECT year, count(*) AS observations, sum(value) AS total_gdp_usd
FROM clean_panel
WHERE year BETWEEN 2000 AND 2020 AND continent IS DISTINCT FROM 'Global'
GROUP BY year
