SELECT DISTINCT ON (order_id)
    order_id, review_id, review_score, review_creation_date, count(*) OVER (PARTITION BY order_id) AS review_count
FROM silver_reviews
ORDER BY order_id, review_creation_date DESC NULLS LAST, review_answer_timestamp DESC NULLS LAST, review_id DESC
