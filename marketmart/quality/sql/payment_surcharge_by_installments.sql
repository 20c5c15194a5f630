WITH balances AS (
    SELECT max_installments, sum(price + freight_value) AS owed, total_payment_value - owed AS difference
    FROM sold_items
    GROUP BY order_id, max_installments, total_payment_value
)
SELECT
    max_installments,
    count(*) AS orders,
    count(*) FILTER (abs(difference) > 0.01) AS mismatched_orders,
    sum(difference) / nullif(sum(owed), 0) AS surcharge_rate
FROM balances
WHERE difference IS NOT NULL
GROUP BY max_installments
