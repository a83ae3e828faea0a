SELECT *,
       if(row_number() OVER (ORDER BY growth_rate_pct DESC, continent) = 1,
          '*** FASTEST ***', '') AS winner
FROM (
    SELECT continent,
           round_even(ends.gdp_start * 100, 0) / 100 AS gdp_start,
           round_even(ends.gdp_end * 100, 0) / 100 AS gdp_end,
           round_even((ends.gdp_end - ends.gdp_start) / ends.gdp_start * 100 * 100, 0) / 100
               AS growth_rate_pct
    FROM endpoint_totals ends
)
