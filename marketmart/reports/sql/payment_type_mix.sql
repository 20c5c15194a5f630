WITH per_order AS (
    SELECT
        array_to_string(list_sort(list(DISTINCT coalesce(payment_type, 'unknown'))), ', ') AS payment_types,
        count(*) AS payments,
        sum(payment_value) AS paid
    FROM silver_payments
    GROUP BY order_id
)
SELECT payment_types, count(*) AS orders, sum(payments)::BIGINT AS payments, sum(paid)::DECIMAL(28, 2) AS total_paid
FROM per_order
GROUP BY payment_types
