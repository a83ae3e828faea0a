SELECT country_code, indicator_code, year, country_name, continent, value, revision_id
FROM cell_versions
QUALIFY value IS NOT NULL AND row_number() OVER (
    PARTITION BY country_code, indicator_code, year
    ORDER BY published_at DESC NULLS LAST, revision_id DESC, row_id DESC
) = 1
