SELECT row_id, country_name, country_code, indicator_name, indicator_code, continent, year, value
FROM stripped_cells
WHERE value > 0
