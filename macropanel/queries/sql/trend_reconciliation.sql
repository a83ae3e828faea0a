SELECT year,
       sum(if(continent = 'Global', value, 0)) AS bloc_usd,
       sum(if(continent IS NULL, value, 0)) AS no_continent_usd,
       sum(if(continent <> 'Global' AND country_name IS NULL, value, 0)) AS no_name_usd,
       sum(if(continent <> 'Global' AND country_name IS NOT NULL, value, 0)) AS ranked_usd,
       sum(value) AS all_usd
FROM clean_panel
GROUP BY year
