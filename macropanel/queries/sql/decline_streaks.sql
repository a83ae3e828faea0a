WITH falls AS (
    SELECT *, year - row_number() OVER (PARTITION BY country_name ORDER BY year) AS run
    FROM annual_growth
    WHERE growth_pct < 0
), runs AS (
    SELECT country_name, min(year) AS start_year, max(year) AS end_year,
           count(*)::INT AS streak_years, min(gdp_usd) AS bottom
    FROM falls
    GROUP BY country_name, run
)
SELECT country_name, start_year, end_year, streak_years,
       (bottom / max(gdp_usd) FILTER (year = start_year - 1) - 1) * 100 AS change_pct,
       end_year = max(year) AS is_ongoing
FROM runs
JOIN country_totals USING (country_name)
GROUP BY country_name, start_year, end_year, streak_years, bottom
