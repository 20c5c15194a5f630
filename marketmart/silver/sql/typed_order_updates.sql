SELECT * REPLACE (
    if(regexp_full_match(order_purchase_timestamp, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?'),
       try_strptime(order_purchase_timestamp, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']), NULL) AS order_purchase_timestamp,
    if(regexp_full_match(order_approved_at, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?'),
       try_strptime(order_approved_at, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']), NULL) AS order_approved_at,
    if(regexp_full_match(order_delivered_carrier_date, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?'),
       try_strptime(order_delivered_carrier_date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']), NULL)
           AS order_delivered_carrier_date,
    if(regexp_full_match(order_delivered_customer_date, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?'),
       try_strptime(order_delivered_customer_date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']), NULL)
           AS order_delivered_customer_date,
    if(regexp_full_match(order_estimated_delivery_date, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?'),
       try_strptime(order_estimated_delivery_date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']), NULL)
           AS order_estimated_delivery_date
)
FROM (SELECT DISTINCT * FROM raw_order_updates)
