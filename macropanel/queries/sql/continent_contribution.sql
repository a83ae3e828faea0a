SELECT continent, round_even(sum(total) * 100, 0) / 100 AS total_gdp_usd,
       round_even(sum(total) / sum(sum(total)) OVER () * 100 * 100, 0) / 100 AS contribution_pct
FROM continent_years
WHERE year BETWEEN 2000 AND 2020
GROUP BY continent
