SELECT country_name,
       last(continent ORDER BY year, row_id) FILTER (continent IS NOT NULL) AS continent,
       max(year) AS last_year,
       round_even(last(value ORDER BY year, row_id) * 100, 0) / 100 AS last_gdp_usd,
       5 AS years_of_decline
FROM declining_country_history
GROUP BY country_name
