SELECT customer_state, avg(delivery_days) AS average_delivery_days, nullif(count(delivery_days), 0) AS delivered_items
FROM sold_items
GROUP BY customer_state
