WITH RECURSIVE pairs AS (
    SELECT DISTINCT country_name, country_code FROM stripped_cells WHERE country_name <> ''
), reached(country_name, other) AS (
    SELECT country_name, country_name FROM pairs
    UNION
    SELECT reached.country_name, far.country_name
    FROM reached
    JOIN pairs near ON near.country_name = reached.other AND near.country_code <> ''
    JOIN pairs far ON far.country_code = near.country_code
)
SELECT country_name, min(other) AS group_name, count(*) AS group_size
FROM reached
GROUP BY country_name
