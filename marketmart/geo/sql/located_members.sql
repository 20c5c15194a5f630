SELECT 'customer' AS kind, customer_id AS member_id, customer_zip_code_prefix AS zip_code_prefix,
    customer_latitude AS latitude, customer_longitude AS longitude
FROM gold_dim_customer
UNION ALL
SELECT 'seller', seller_id, seller_zip_code_prefix, seller_latitude, seller_longitude FROM gold_dim_seller
