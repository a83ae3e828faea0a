SELECT *
FROM (SELECT * FROM clean_panel UNION ALL BY NAME SELECT * FROM clean_revisions)
WHERE country_code IS NOT NULL AND indicator_code IS NOT NULL AND year IS NOT NULL
