SELECT
    date AS purchase_date,
    product_category,
    count(*) AS total_items_sold,
    sum(price)::DECIMAL(28, 2) AS total_revenue,
    sum(freight_value)::DECIMAL(28, 2) AS total_freight
FROM sold_items
GROUP BY date, product_category
