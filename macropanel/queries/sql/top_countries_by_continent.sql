SELECT continent, rank, country_name, gdp_usd
FROM rankings_every_year
WHERE year = 2015 AND side = 'top'
