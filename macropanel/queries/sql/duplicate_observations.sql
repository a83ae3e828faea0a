SELECT country_name, year, count(*) AS observations,
       count(DISTINCT value) AS distinct_values,
       count(DISTINCT country_code) AS distinct_codes,
       count(DISTINCT indicator_code) AS distinct_indicators,
       min(row_id) AS first_row_id, min(value) AS min_value, max(value) AS max_value
FROM clean_panel
WHERE country_name IS NOT NULL
GROUP BY country_name, year
HAVING count(*) > 1
