SELECT country_name, year, value, growth_rate_pct,
       if(growth_rate_pct >= 0, '▲', '▼') AS direction, abs(growth_rate_pct) AS abs_growth_pct
FROM growth_rate
QUALIFY row_number() OVER (PARTITION BY country_name ORDER BY year DESC, row_id DESC) = 1
