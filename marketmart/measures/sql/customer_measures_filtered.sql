SELECT
    year, quarter,
    count(DISTINCT customer_id) FILTER (review_score <= 2) AS total_customers,
    avg(review_score) FILTER (review_score <= 2) AS average_review_score,
    count(*) FILTER (review_score <= 2) AS reviewed_items,
    nullif(count(delivery_days) FILTER (review_score <= 2), 0) AS reviewed_and_delivered_items,
    reviewed_items / nullif(count(*) FILTER (review_score <> 0), 0) AS review_score_percentage
FROM sold_items
WHERE payment_type = 'credit_card'
GROUP BY year, quarter
HAVING reviewed_items > 0
