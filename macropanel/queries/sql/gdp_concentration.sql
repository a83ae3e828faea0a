WITH sorted AS (
    SELECT *, row_number() OVER (peers ORDER BY gdp_usd) AS i, count(*) OVER peers AS n,
           gdp_usd / sum(gdp_usd) OVER peers AS part
    FROM placed_totals
    WHERE continent <> 'Global'
    WINDOW peers AS (PARTITION BY continent, year)
)
SELECT continent, year, count(*) AS countries, median(gdp_usd) AS median_gdp_usd,
       sum(part) FILTER (i > n - 10) * 100 AS top_ten_share_pct, sum(part * part) AS hhi,
       sum((2 * i - n - 1) * part / n) AS gini
FROM sorted
GROUP BY continent, year
