WITH arrivals AS (
    SELECT customer_id, least(greatest(coalesce(min(year(order_purchase_timestamp)), 2019), 2016), 2019) - 2015
        AS first_load
    FROM silver_customers LEFT JOIN silver_orders USING (customer_id)
    GROUP BY customer_id
)
SELECT customer_id, row_number() OVER (ORDER BY first_load, customer_id) AS customer_key, first_load::INT AS first_load
FROM arrivals
