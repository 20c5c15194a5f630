SELECT
    geolocation_city AS city,
    count(DISTINCT geolocation_state) AS state_count,
    string_agg(DISTINCT geolocation_state, ', ' ORDER BY geolocation_state) AS states,
    count(*) AS prefix_count
FROM silver_geolocation
WHERE geolocation_city IS NOT NULL AND geolocation_state IS NOT NULL
GROUP BY geolocation_city
HAVING state_count > 1
