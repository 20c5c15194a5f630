WITH judged AS (
    SELECT reason, price FROM rejected_items
    UNION ALL
    SELECT
        CASE
            WHEN least(price, freight_value, total_payment_value) < 0 THEN 'negative_amount'
            WHEN review_score NOT IN (1, 2, 3, 4, 5) THEN 'invalid_review_score'
            WHEN delivery_days < 0 THEN 'negative_delivery_days'
            ELSE 'published'
        END,
        price
    FROM sold_items
)
SELECT outcome, count(reason) AS items, coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue
FROM unnest([
    'missing_order', 'missing_customer', 'missing_seller', 'missing_product', 'outside_calendar',
    'negative_amount', 'invalid_review_score', 'negative_delivery_days', 'published'
]) AS outcomes (outcome)
LEFT JOIN judged ON reason = outcome
GROUP BY outcome
