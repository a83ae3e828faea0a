SELECT row_id, country_name, year, value,
       round_even((value / lag(value) OVER steps - 1) * 100 * 100, 0) / 100 AS growth_rate_pct
FROM panel_slice
WHERE country_name IS NOT NULL
WINDOW steps AS (PARTITION BY country_name ORDER BY year, row_id)
QUALIFY NOT isnan(growth_rate_pct)
