SELECT *
FROM (
    SELECT country_name, country_code, indicator_name, indicator_code, continent,
           'y' || year AS header, value
    FROM clean_panel
    WHERE year BETWEEN 2000 AND 2020
) PIVOT (
    sum(value) FOR header IN (
        y2000, y2001, y2002, y2003, y2004, y2005, y2006, y2007, y2008, y2009, y2010,
        y2011, y2012, y2013, y2014, y2015, y2016, y2017, y2018, y2019, y2020
    )
)
