WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY gdp_usd DESC, country_name) AS place
    FROM country_totals
)
SELECT country_name, early.gdp_usd AS gdp_start, late.gdp_usd AS gdp_end,
       early.place AS rank_start, late.place AS rank_end, early.place - late.place AS places_gained
FROM (SELECT * FROM ranked WHERE year = 2000) early
FULL JOIN (SELECT * FROM ranked WHERE year = 2020) late USING (country_name)
