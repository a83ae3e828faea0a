WITH classes AS (
    SELECT country_name, year,
           CASE WHEN gdp_usd >= 1e12 THEN 'T' WHEN gdp_usd >= 1e9 THEN 'B'
                WHEN gdp_usd >= 1e6 THEN 'M' ELSE 'small' END AS size
    FROM country_totals
), moves AS (
    SELECT coalesce(early.year, late.year - 10) AS start_year,
           coalesce(early.size, 'none') AS from_class, coalesce(late.size, 'none') AS to_class
    FROM classes early
    FULL JOIN classes late ON late.country_name = early.country_name AND late.year = early.year + 10
)
SELECT start_year, from_class, to_class, count(*) AS countries,
       count(*) / sum(count(*)) OVER (PARTITION BY start_year, from_class) * 100 AS share_pct
FROM moves
WHERE start_year IN (1960, 1970, 1980, 1990, 2000, 2010)
GROUP BY start_year, from_class, to_class
