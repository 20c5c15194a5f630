SELECT
    row_number() OVER (ORDER BY seller_id) AS seller_key,
    seller_id,
    seller_city[:50] AS seller_city,
    seller_state[:2] AS seller_state,
    state_name AS seller_state_name,
    seller_zip_code_prefix,
    avg_latitude AS seller_latitude,
    avg_longitude AS seller_longitude
FROM silver_sellers LEFT JOIN gold_dim_location ON zip_code_prefix = seller_zip_code_prefix
