SELECT country_name,
       arg_max(COLUMNS('^(country_code|indicator_name|indicator_code|continent|year|value)$'),
               (year, row_id)) AS "\1"
FROM clean_panel
WHERE country_name IS NOT NULL
GROUP BY country_name
