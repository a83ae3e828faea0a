SELECT country_name, year, growth_pct, median(growth_pct) OVER country AS median_pct,
       0.6745 * (growth_pct - median_pct) / mad(growth_pct) OVER country AS score
FROM annual_growth
WINDOW country AS (PARTITION BY country_name)
QUALIFY count(*) OVER country >= 8 AND mad(growth_pct) OVER country >= 1e-9 AND abs(score) > 3.5
