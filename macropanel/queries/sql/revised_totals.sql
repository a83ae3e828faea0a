WITH newest AS (
    SELECT *
    FROM clean_revisions
    WHERE country_code IS NOT NULL AND indicator_code IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY country_code, indicator_code, year
        ORDER BY published_at DESC, revision_id DESC
    ) = 1
)
SELECT continent, year, count(*) AS cells, sum(value) AS total_gdp_usd
FROM newest
WHERE value IS NOT NULL AND continent IS DISTINCT FROM 'Global'
GROUP BY continent, year
