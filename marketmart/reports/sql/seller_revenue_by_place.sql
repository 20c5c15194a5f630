SELECT
    seller_state, seller_city,
    sum(revenue)::DECIMAL(28, 2) AS total_revenue,
    count(*) AS sellers,
    avg(seller_latitude) AS latitude,
    avg(seller_longitude) AS longitude
FROM gold_dim_seller JOIN (SELECT seller_id, sum(price) AS revenue FROM sold_items GROUP BY seller_id) USING (seller_id)
GROUP BY seller_state, seller_city
