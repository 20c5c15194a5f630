SELECT delivery_days, avg(review_score) AS average_review_score,
    nullif(count(review_score), 0) AS reviewed_and_delivered_items
FROM sold_items
WHERE delivery_days IS NOT NULL
GROUP BY delivery_days
