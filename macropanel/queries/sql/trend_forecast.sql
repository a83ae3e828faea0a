WITH lines AS (
    SELECT country_name, regr_slope(ln(gdp_usd), year - 2020) AS slope,
           regr_intercept(ln(gdp_usd), year - 2020) AS height
    FROM country_totals
    WHERE year BETWEEN 2000 AND 2020
    GROUP BY country_name
    HAVING count(*) >= 5
)
SELECT country_name, year, exp(height + slope * (year - 2020)) AS forecast_usd,
       exp(slope) AS growth_factor, gdp_usd AS actual_usd
FROM (SELECT *, unnest(range(2021, 2026))::INT AS year FROM lines)
LEFT JOIN country_totals USING (country_name, year)
