SELECT
    row_number() OVER (ORDER BY customer_id) AS customer_key,
    customer_id,
    customer_city[:50] AS customer_city,
    customer_state[:2] AS customer_state,
    state_name AS customer_state_name,
    customer_zip_code_prefix,
    avg_latitude AS customer_latitude,
    avg_longitude AS customer_longitude
FROM silver_customers LEFT JOIN gold_dim_location ON zip_code_prefix = customer_zip_code_prefix
