SELECT continent, year, side,
       (row_number() OVER (
           PARTITION BY continent, year, side
           ORDER BY if(side = 'top', -gdp_usd, gdp_usd), country_name
       ))::INT AS rank,
       country_name, gdp_usd
FROM (SELECT *, unnest(['top', 'bottom']) AS side FROM placed_totals)
QUALIFY rank <= 10
