SELECT
    date AS backlog_date,
    customer_state,
    count(*) AS open_orders,
    count(*) FILTER (order_estimated_delivery_date::DATE < date) AS overdue_orders
FROM silver_orders
JOIN gold_dim_customer USING (customer_id)
JOIN calendar_dates
    ON order_purchase_timestamp::DATE <= date
        AND date < coalesce(order_delivered_customer_date::DATE, DATE '9999-12-31')
WHERE coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
GROUP BY date, customer_state
