WITH calendar AS (
    SELECT country_name, unnest(generate_series(min(year), max(year)))::INT AS year
    FROM country_totals
    GROUP BY country_name
)
SELECT calendar.country_name, calendar.year,
       if(early.year = late.year, early.gdp_usd,
          early.gdp_usd + (late.gdp_usd - early.gdp_usd)
              * (calendar.year - early.year) / (late.year - early.year)) AS gdp_usd,
       early.year < late.year AS is_filled
FROM calendar
ASOF JOIN country_totals early
    ON early.country_name = calendar.country_name AND calendar.year >= early.year
ASOF JOIN country_totals late
    ON late.country_name = calendar.country_name AND calendar.year <= late.year
