SELECT continent, early.total AS gdp_start, late.total AS gdp_end
FROM continent_years early
JOIN continent_years late USING (continent)
WHERE early.year = 2000 AND late.year = 2020
