WITH durations AS (
    SELECT
        date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
        unnest(['approval', 'handling', 'transit']) AS stage,
        unnest([
            date_diff('second', order_purchase_timestamp, order_approved_at),
            date_diff('second', order_approved_at, order_delivered_carrier_date),
            date_diff('second', order_delivered_carrier_date, order_delivered_customer_date)
        ]) AS duration
    FROM silver_orders
    WHERE order_purchase_timestamp IS NOT NULL
), sorted AS (
    SELECT purchase_month, stage,
        count(*) FILTER (duration >= 0) AS orders,
        count(*) FILTER (duration < 0) AS negative_orders,
        avg(duration) FILTER (duration >= 0) AS mean_seconds,
        list(duration ORDER BY duration) FILTER (duration >= 0) AS in_order
    FROM durations
    WHERE duration IS NOT NULL
    GROUP BY purchase_month, stage
)
SELECT * EXCLUDE (in_order), in_order[(orders + 1) // 2] AS median_seconds,
    in_order[(9 * orders + 9) // 10] AS p90_seconds
FROM sorted
