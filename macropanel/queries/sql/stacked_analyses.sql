SELECT analysis, rank, country_name, continent, year, gdp_usd, value, growth_rate_pct,
       avg_gdp_usd, total_gdp_usd, gdp_start, gdp_end, winner, last_year, last_gdp_usd,
       years_of_decline, contribution_pct
FROM (
    SELECT 'top_10' AS analysis, * FROM top_countries
    UNION ALL BY NAME SELECT 'bottom_10' AS analysis, * FROM bottom_countries
    UNION ALL BY NAME SELECT 'growth_rate' AS analysis, * FROM growth_rate
    UNION ALL BY NAME SELECT 'avg_continent' AS analysis, * FROM avg_by_continent
    UNION ALL BY NAME SELECT 'global_trend' AS analysis, * FROM global_trend
    UNION ALL BY NAME SELECT 'fastest' AS analysis, * FROM fastest_continent
    UNION ALL BY NAME SELECT 'decline' AS analysis, * FROM consistent_decline
    UNION ALL BY NAME SELECT 'contribution' AS analysis, * FROM continent_contribution
)
