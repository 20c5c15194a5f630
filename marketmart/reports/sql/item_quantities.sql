SELECT
    order_id, product_id, seller_id,
    count(*) AS quantity,
    sum(price)::DECIMAL(28, 2) AS revenue,
    sum(freight_value)::DECIMAL(28, 2) AS freight
FROM sold_items
GROUP BY order_id, product_id, seller_id
