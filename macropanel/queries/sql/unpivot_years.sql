SELECT row_id, country_name, country_code, indicator_name, indicator_code, continent,
       header[2:]::INT AS year, raw_value,
       CASE WHEN regexp_full_match(raw_value,
                '[\s\v]*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity))[\s\v]*')
            THEN regexp_replace(raw_value, '[\s\v]', '', 'g')::DOUBLE END AS value
FROM gdp_wide UNPIVOT INCLUDE NULLS (raw_value FOR header IN (COLUMNS('^y\d+$')))
