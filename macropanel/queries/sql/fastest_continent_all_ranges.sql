SELECT early.year AS start_year, late.year AS end_year, continent,
       round_even((late.total - early.total) / early.total * 100 * 100, 0) / 100
           AS growth_rate_pct,
       row_number() OVER (
           PARTITION BY early.year, late.year ORDER BY growth_rate_pct DESC, continent
       ) = 1 AS is_fastest
FROM continent_years early
JOIN continent_years late USING (continent)
WHERE early.year < late.year
