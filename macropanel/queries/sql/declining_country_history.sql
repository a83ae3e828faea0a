SELECT row_id, country_name, continent, year, value
FROM clean_panel
WHERE continent IS DISTINCT FROM 'Global'
  AND country_name IN (SELECT country_name FROM decline_flags WHERE is_declining)
