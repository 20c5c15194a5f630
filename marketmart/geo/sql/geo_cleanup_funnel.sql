WITH places (stage, stage_name, prefix, city, state) AS (
    SELECT 1, 'raw', geolocation_zip_code_prefix, geolocation_city, geolocation_state FROM raw_geolocation
    UNION
    SELECT 2, 'case_and_trim', geolocation_zip_code_prefix, trim(lower(geolocation_city), ' '),
        trim(upper(geolocation_state), ' ')
    FROM raw_geolocation
    UNION
    SELECT 3, 'accents_and_hyphens', prefix, city, state FROM normalized_points
    UNION
    SELECT 4, 'vote', geolocation_zip_code_prefix, geolocation_city, geolocation_state FROM silver_geolocation
)
SELECT stage, stage_name, sum(spellings)::BIGINT AS places, count(*) FILTER (spellings > 1) AS ambiguous_prefixes
FROM (SELECT stage, stage_name, count(*) AS spellings FROM places GROUP BY stage, stage_name, prefix)
GROUP BY stage, stage_name
