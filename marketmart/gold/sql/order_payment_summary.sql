SELECT
    order_id,
    first(payment_type ORDER BY payment_value DESC NULLS LAST, payment_sequential) AS payment_type,
    sum(payment_value)::DECIMAL(28, 2) AS total_payment_value,
    count(*) AS payment_count,
    max(payment_installments) AS max_installments
FROM silver_payments
GROUP BY order_id
