SELECT customer_state, avg(review_score) AS average_review_score, avg(delivery_days) AS average_delivery_days
FROM sold_items
GROUP BY customer_state
