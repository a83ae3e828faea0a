WITH steps AS (
    SELECT row_id, year, year - lag(year) OVER (PARTITION BY row_id ORDER BY year) - 1 AS skipped
    FROM clean_panel
)
SELECT row_id, country_name, count(year)::INT AS valid_years,
       min(year) AS first_year, max(year) AS last_year,
       (count(*) FILTER (skipped > 0))::INT AS gap_count,
       coalesce(max(skipped), 0) AS longest_gap
FROM (SELECT DISTINCT row_id, country_name FROM stripped_cells)
LEFT JOIN steps USING (row_id)
GROUP BY row_id, country_name
