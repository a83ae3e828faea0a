SELECT row_id, indicator_name, indicator_code, year, raw_value, value,
       regexp_replace(COLUMNS('^(country_name|country_code|continent)$'),
           '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS "\1"
FROM unpivot_years
