SELECT country_name, year, (count(*) OVER period)::INT AS rates,
       avg(growth_pct) OVER period AS mean_growth_pct,
       stddev_samp(growth_pct) OVER period AS volatility_pct
FROM annual_growth
WINDOW period AS (PARTITION BY country_name ORDER BY year RANGE 4 PRECEDING)
