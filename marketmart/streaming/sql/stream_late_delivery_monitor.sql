SELECT
    window_start,
    count(*) AS reports,
    count(*) FILTER (order_delivered_customer_date > order_estimated_delivery_date) AS late_reports,
    late_reports / reports AS late_share
FROM (SELECT *, updated_at::DATE - unnest(range(7))::INT AS window_start FROM typed_order_updates)
WHERE order_delivered_customer_date IS NOT NULL
GROUP BY window_start
