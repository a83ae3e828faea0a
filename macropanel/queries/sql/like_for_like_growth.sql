WITH ends AS (
    SELECT continent, max(gdp_usd) FILTER (year = 2000) AS early,
           max(gdp_usd) FILTER (year = 2020) AS late
    FROM placed_totals
    WHERE year IN (2000, 2020) AND continent <> 'Global'
    GROUP BY continent, country_name
)
SELECT continent, count(early + late) AS countries_both,
       count(*) FILTER (early IS NULL) AS countries_entered,
       count(*) FILTER (late IS NULL) AS countries_left,
       sum(early) FILTER (late IS NOT NULL) AS gdp_start,
       sum(late) FILTER (early IS NOT NULL) AS gdp_end,
       round_even((gdp_end - gdp_start) / gdp_start * 100 * 100, 0) / 100 AS growth_rate_pct
FROM ends
GROUP BY continent
