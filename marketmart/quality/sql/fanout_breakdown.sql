WITH orders AS (
    SELECT count(DISTINCT order_item_id) AS i, greatest(count(DISTINCT review_id), 1) AS r, count(*) AS joined
    FROM silver_order_items LEFT JOIN silver_reviews USING (order_id)
    GROUP BY order_id
)
SELECT
    coalesce(sum(i), 0)::BIGINT AS item_rows,
    coalesce(sum(joined), 0)::BIGINT AS joined_rows,
    joined_rows - item_rows AS surplus_rows,
    coalesce(sum(r - 1), 0)::BIGINT AS from_extra_reviews,
    coalesce(sum((i - 1) * (r - 1)), 0)::BIGINT AS from_multiplication,
    count(*) FILTER (r > 1) AS affected_orders
FROM orders
