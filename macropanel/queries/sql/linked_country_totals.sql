SELECT group_name, year, min(country_name) FILTER (newness = 1) AS source_name,
       sum(gdp_usd) FILTER (newness = 1) AS gdp_usd, count(*) AS names_reporting,
       coalesce(sum(gdp_usd) FILTER (newness > 1), 0) AS overlap_usd
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY group_name, year ORDER BY first_year DESC, last_year DESC, country_name
    ) AS newness
    FROM (
        SELECT coalesce(group_name, country_name) AS group_name, country_name, year, gdp_usd,
               min(year) OVER names AS first_year, max(year) OVER names AS last_year
        FROM country_totals LEFT JOIN country_identity_groups USING (country_name)
        WINDOW names AS (PARTITION BY country_name)
    )
)
GROUP BY group_name, year
