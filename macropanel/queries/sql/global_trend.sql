SELECT year, total_gdp_usd FROM counted_trend
