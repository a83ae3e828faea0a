WITH steps AS (
    SELECT country_name, row_number() OVER backwards - 1 AS steps_back,
           value < lead(value) OVER backwards AS fell
    FROM clean_panel
    WHERE continent IS DISTINCT FROM 'Global' AND country_name IS NOT NULL
    WINDOW backwards AS (PARTITION BY country_name ORDER BY year DESC, row_id DESC)
)
SELECT country_name, count(*) AS observations,
       min(steps_back) FILTER (fell IS NOT TRUE) AS trailing_declines,
       trailing_declines >= 5 AS is_declining
FROM steps
GROUP BY country_name
