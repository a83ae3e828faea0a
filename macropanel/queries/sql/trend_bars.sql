SELECT year, total_gdp_usd,
       CASE WHEN total_gdp_usd >= 1e12 THEN printf('$%.2fT', total_gdp_usd / 1e12)
            WHEN total_gdp_usd >= 1e9 THEN printf('$%.2fB', total_gdp_usd / 1e9)
            WHEN total_gdp_usd >= 1e6 THEN printf('$%.2fM', total_gdp_usd / 1e6)
            ELSE printf('$%,d', round_even(total_gdp_usd, 0)::BIGINT) END AS usd_label,
       floor(total_gdp_usd / max(total_gdp_usd) OVER () * 30)::INT AS bar_length,
       repeat('█', bar_length) AS bar
FROM global_trend
