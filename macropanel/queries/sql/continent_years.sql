SELECT continent, year, sum(value) AS total
FROM clean_panel
WHERE continent <> 'Global'
GROUP BY continent, year
