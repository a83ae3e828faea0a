WITH cells AS (
    SELECT arg_max(value, row_id) AS base_value,
           last({'continent': continent, 'value': value} ORDER BY published_at, revision_id)
               FILTER (revision_id IS NOT NULL) AS latest
    FROM cell_versions
    GROUP BY country_code, indicator_code, year
    HAVING count(row_id) > 0 AND count(revision_id) > 0
)
SELECT latest.continent, count(*) AS revised_cells,
       count(*) FILTER (latest.value > base_value) AS raised,
       count(*) FILTER (latest.value < base_value) AS lowered,
       count(*) FILTER (latest.value IS NULL) AS withdrawn,
       (exp(avg(ln(latest.value / base_value))) - 1) * 100 AS mean_change_pct,
       (exp(avg(abs(ln(latest.value / base_value)))) - 1) * 100 AS mean_abs_change_pct
FROM cells
GROUP BY latest.continent
