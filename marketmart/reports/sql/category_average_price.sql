SELECT product_category, avg(price) AS average_item_price, count(*) AS total_items_sold
FROM sold_items
GROUP BY product_category
