WITH affected AS (
    SELECT zip_code_prefix, count(*) FILTER (kind = 'customer') AS customers,
        count(*) FILTER (kind = 'seller') AS sellers
    FROM located_members
    WHERE NOT (latitude BETWEEN -35 AND 6 AND longitude BETWEEN -75 AND -30)
    GROUP BY zip_code_prefix
)
SELECT
    zip_code_prefix,
    geolocation_lat AS latitude,
    geolocation_lng AS longitude,
    customers,
    sellers,
    (latitude BETWEEN -35 AND 6 AND longitude BETWEEN -75 AND -30) IS FALSE AS is_outside,
    CASE
        WHEN NOT is_outside THEN NULL
        WHEN -latitude BETWEEN -35 AND 6 AND longitude BETWEEN -75 AND -30 THEN 'latitude'
        WHEN latitude BETWEEN -35 AND 6 AND -longitude BETWEEN -75 AND -30 THEN 'longitude'
        WHEN -latitude BETWEEN -35 AND 6 AND -longitude BETWEEN -75 AND -30 THEN 'both'
        ELSE 'none'
    END AS sign_fix
FROM affected JOIN raw_geolocation ON geolocation_zip_code_prefix = zip_code_prefix
