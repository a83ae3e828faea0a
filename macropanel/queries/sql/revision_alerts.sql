WITH base AS (
    SELECT country_code, indicator_code, year, arg_max(value, row_id) AS base_value
    FROM clean_panel
    GROUP BY country_code, indicator_code, year
)
SELECT revision_id, country_code, indicator_code, year, base_value, value AS new_value,
       round_even((value / base_value - 1) * 100 * 100, 0) / 100 AS change_pct
FROM clean_revisions
JOIN base USING (country_code, indicator_code, year)
WHERE abs(change_pct) >= 10
