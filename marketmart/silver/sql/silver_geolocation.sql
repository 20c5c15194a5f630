SELECT
    prefix AS geolocation_zip_code_prefix,
    city AS geolocation_city,
    state AS geolocation_state,
    avg(lat) AS avg_lat,
    avg(lng) AS avg_lng,
    state_name AS geolocation_state_name
FROM normalized_points LEFT JOIN state_names USING (state)
GROUP BY prefix, city, state, state_name
QUALIFY row_number() OVER (PARTITION BY prefix ORDER BY count(*) DESC, city NULLS LAST, state NULLS LAST) = 1
