SELECT continent, year, count(*) AS cells,
       count(*) FILTER (raw_value IS NULL) AS missing_cells,
       count(*) FILTER (raw_value IS NOT NULL AND value IS NULL) AS unparsed_cells,
       count(*) FILTER (value = 0) AS zero_cells,
       count(*) FILTER (value < 0) AS negative_cells,
       count(*) FILTER (value > 0) AS kept_cells
FROM stripped_cells
GROUP BY continent, year
