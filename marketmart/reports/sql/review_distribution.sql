SELECT
    review_score,
    count(*) AS reviewed_items,
    count(*) / (SELECT nullif(count(*), 0) FROM sold_items WHERE review_score <> 0) AS review_score_percentage
FROM sold_items
WHERE review_score IS NOT NULL
GROUP BY review_score
