WITH pairs AS (
    SELECT customer_state, product_category,
        sum(price)::DECIMAL(28, 2) AS total_revenue, count(DISTINCT order_id) AS total_orders
    FROM sold_items
    GROUP BY ALL
), states AS (
    SELECT customer_state AS state, sum(price)::DECIMAL(28, 2) AS state_revenue,
        count(DISTINCT order_id) AS state_orders
    FROM sold_items
    GROUP BY ALL
)
SELECT * EXCLUDE (state),
    total_revenue / nullif(state_revenue, 0) AS revenue_share, total_orders / state_orders AS order_share
FROM pairs JOIN states ON customer_state IS NOT DISTINCT FROM state
