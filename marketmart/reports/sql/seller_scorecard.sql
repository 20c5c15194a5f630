WITH sellers AS (
    SELECT
        seller_id,
        coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue,
        count(DISTINCT order_id) AS orders,
        count(*) AS items,
        count(*) FILTER (is_late_delivery = 1) AS late_items,
        count(*) FILTER (order_delivered_carrier_date > shipping_limit_date) AS missed_dispatch_items,
        avg(review_score) AS average_review_score
    FROM sold_items
    GROUP BY seller_id
)
SELECT *,
    row_number() OVER ranking AS position,
    sum(revenue) OVER ranking / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM sellers
WINDOW ranking AS (ORDER BY revenue DESC, seller_id)
