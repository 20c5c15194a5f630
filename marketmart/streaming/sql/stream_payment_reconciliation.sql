WITH owed AS (
    SELECT order_id, count(*) AS item_count, sum(price::DECIMAL(28, 2) + freight_value)::DECIMAL(28, 2) AS items_total
    FROM silver_order_items
    GROUP BY order_id
)
SELECT
    order_id,
    coalesce(item_count, 0) AS items,
    coalesce(payment_count, 0) AS payments,
    items_total,
    total_payment_value AS paid_total,
    CASE
        WHEN items = 0 THEN 'no_items'
        WHEN payments = 0 THEN 'unpaid'
        WHEN paid_total - items_total IS NULL THEN 'unknown'
        WHEN paid_total - items_total > 0.01 THEN 'overpaid'
        WHEN paid_total - items_total < -0.01 THEN 'underpaid'
        ELSE 'matched'
    END AS balance_state
FROM owed FULL JOIN order_payment_summary USING (order_id)
