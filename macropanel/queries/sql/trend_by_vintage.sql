WITH in_force AS (
    SELECT *
    FROM (SELECT *, make_date(2026, unnest(range(1, 8)), 1) AS as_of FROM cell_versions)
    WHERE year BETWEEN 2000 AND 2020 AND (published_at IS NULL OR published_at < as_of)
    QUALIFY row_number() OVER (
        PARTITION BY as_of, country_code, indicator_code, year
        ORDER BY published_at DESC NULLS LAST, revision_id DESC, row_id DESC
    ) = 1
)
SELECT as_of, year, count(*) AS cells, sum(value) AS total_gdp_usd
FROM in_force
WHERE value IS NOT NULL AND continent IS DISTINCT FROM 'Global'
GROUP BY as_of, year
