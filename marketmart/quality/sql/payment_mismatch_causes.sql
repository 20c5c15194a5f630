SELECT
    order_id,
    sum(price::DECIMAL(28, 2) + freight_value)::DECIMAL(28, 2) AS items_total,
    total_payment_value AS paid_total,
    (paid_total - items_total)::DECIMAL(28, 2) AS difference,
    CASE
        WHEN max_installments > 1 THEN 'installments'
        WHEN kinds > 1 THEN 'several_payment_types'
        ELSE 'unexplained'
    END AS cause
FROM sold_items
JOIN (SELECT order_id, count(DISTINCT payment_type) AS kinds FROM silver_payments GROUP BY order_id) USING (order_id)
GROUP BY order_id, total_payment_value, max_installments, kinds
HAVING abs(difference) > 0.01
