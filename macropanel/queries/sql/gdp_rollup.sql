SELECT ['continent_decade', 'continent', 'decade', 'all'][grouping(continent, decade) + 1] AS grain,
       continent, decade, count(*) AS observations, count(DISTINCT country_name) AS countries,
       sum(value) AS total_gdp_usd, avg(value) AS avg_gdp_usd
FROM (SELECT *, year // 10 * 10 AS decade FROM clean_panel)
WHERE continent IS DISTINCT FROM 'Global'
GROUP BY CUBE (continent, decade)
HAVING count(*) > 0
