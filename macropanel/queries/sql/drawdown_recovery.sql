WITH peaks AS (
    SELECT *, max(gdp_usd) OVER (PARTITION BY country_name ORDER BY year) AS peak
    FROM country_totals
), troughs AS (
    SELECT country_name, year AS trough_year, peak, gdp_usd / peak AS ratio
    FROM peaks
    WHERE gdp_usd < peak
    QUALIFY row_number() OVER (PARTITION BY country_name ORDER BY ratio, year) = 1
)
SELECT country_name, min(year) FILTER (gdp_usd = peak) AS peak_year, trough_year,
       (ratio - 1) * 100 AS drawdown_pct,
       min(year) FILTER (year > trough_year AND gdp_usd >= peak) AS recovery_year
FROM troughs
JOIN country_totals USING (country_name)
GROUP BY country_name, trough_year, ratio
