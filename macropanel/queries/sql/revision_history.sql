SELECT revision_id, country_code, indicator_code, year,
       (row_number() OVER cell)::INT AS version_no, published_at AS valid_from,
       lead(published_at) OVER cell AS valid_to, value,
       (value / lag(value) OVER cell - 1) * 100 AS change_pct
FROM clean_revisions
WHERE country_code IS NOT NULL AND indicator_code IS NOT NULL AND year IS NOT NULL
WINDOW cell AS (PARTITION BY country_code, indicator_code, year ORDER BY published_at, revision_id)
