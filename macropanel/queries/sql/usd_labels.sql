SELECT row_id, year, round_even(value * 100, 0) / 100 AS rounded_value,
       CASE WHEN value >= 1e12 THEN printf('$%.2fT', value / 1e12)
            WHEN value >= 1e9 THEN printf('$%.2fB', value / 1e9)
            WHEN value >= 1e6 THEN printf('$%.2fM', value / 1e6)
            ELSE printf('$%,d', round_even(value, 0)::BIGINT) END AS usd_label
FROM clean_panel
