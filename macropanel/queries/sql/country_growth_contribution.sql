WITH ends AS (
    SELECT continent, country_name,
           sum(if(year = 2000, value, 0)) AS gdp_start, sum(if(year = 2020, value, 0)) AS gdp_end
    FROM clean_panel
    WHERE year IN (2000, 2020) AND continent IN (SELECT continent FROM endpoint_totals)
    GROUP BY continent, country_name
)
SELECT *,
       (gdp_end - gdp_start) / sum(gdp_start) OVER (PARTITION BY continent) * 100
           AS contribution_pts
FROM ends
