SELECT
    row_number() OVER (ORDER BY geolocation_zip_code_prefix) AS location_key,
    geolocation_zip_code_prefix AS zip_code_prefix,
    geolocation_city[:50] AS city,
    geolocation_state[:2] AS state,
    geolocation_state_name AS state_name,
    avg_lat AS avg_latitude,
    avg_lng AS avg_longitude
FROM silver_geolocation
