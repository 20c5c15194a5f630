SELECT *
FROM typed_reviews
QUALIFY row_number() OVER (
    PARTITION BY review_id, order_id
    ORDER BY review_score NULLS LAST, review_comment_title NULLS LAST, review_comment_message NULLS LAST,
        review_creation_date NULLS LAST, review_answer_timestamp NULLS LAST
) = 1
