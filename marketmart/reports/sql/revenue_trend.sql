SELECT
    CASE WHEN year IS NULL THEN 'all' WHEN month IS NULL THEN 'year' WHEN day_of_month IS NULL THEN 'month'
        ELSE 'day' END
        AS grain,
    year, month, day_of_month,
    sum(price)::DECIMAL(28, 2) AS total_revenue,
    count(DISTINCT order_id) AS total_orders
FROM sold_items
GROUP BY ROLLUP (year, month, day_of_month)
