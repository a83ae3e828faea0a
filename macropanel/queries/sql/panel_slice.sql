SELECT * FROM clean_panel WHERE continent = 'Asia' AND year BETWEEN 2000 AND 2020
