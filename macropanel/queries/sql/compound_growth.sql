SELECT country_name, min(year) AS first_year, max(year) AS last_year,
       arg_min(gdp_usd, year) AS gdp_first, arg_max(gdp_usd, year) AS gdp_last,
       (pow(gdp_last / gdp_first, 1 / (last_year - first_year)) - 1) * 100 AS cagr_pct
FROM country_totals
WHERE year BETWEEN 2000 AND 2020
GROUP BY country_name
HAVING count(*) > 1
