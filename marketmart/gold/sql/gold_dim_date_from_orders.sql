SELECT *
FROM all_dates
WHERE year >= (SELECT min(year(order_purchase_timestamp)) FROM silver_orders)
    AND year <= (SELECT max(year(order_purchase_timestamp)) FROM silver_orders)
