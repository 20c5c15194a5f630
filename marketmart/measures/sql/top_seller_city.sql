WITH winners AS (
    SELECT year, month, product_category, seller_city, sum(price) AS revenue
    FROM sold_items
    GROUP BY GROUPING SETS ((year, month, product_category, seller_city), (seller_city))
    QUALIFY rank() OVER (PARTITION BY year, month, product_category ORDER BY revenue DESC NULLS LAST) = 1
)
SELECT
    year, month, product_category,
    if(count(revenue) = 1, coalesce(min(upper(seller_city[:1]) || lower(seller_city[2:])), ''), '') AS top_seller_city,
    sum(revenue)::DECIMAL(28, 2) AS top_seller_city_revenue
FROM winners
GROUP BY year, month, product_category
