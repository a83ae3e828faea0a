SELECT (row_number() OVER (ORDER BY growth_rate_pct DESC, country_name))::INT AS rank,
       country_name, year, value, growth_rate_pct
FROM latest_growth
QUALIFY rank <= 15
