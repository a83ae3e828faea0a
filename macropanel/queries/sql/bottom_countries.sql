SELECT rank, country_name, gdp_usd
FROM rankings_every_year
WHERE continent = 'Asia' AND year = 2015 AND side = 'bottom'
