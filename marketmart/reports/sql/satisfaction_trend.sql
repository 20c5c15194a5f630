SELECT year, avg(review_score) AS average_review_score, nullif(count(review_score), 0) AS reviewed_items
FROM sold_items
GROUP BY year
