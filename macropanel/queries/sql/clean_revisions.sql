SELECT DISTINCT revision_id, indicator_code, obs_year AS year, published_at, received_at,
       regexp_replace(COLUMNS('^(country_name|country_code|continent)$'),
           '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS "\1",
       CASE WHEN regexp_full_match(raw_value,
                '[\s\v]*\+?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity))[\s\v]*')
            THEN nullif(regexp_replace(raw_value, '[\s\v]', '', 'g')::DOUBLE, 0) END AS value
FROM gdp_revisions
