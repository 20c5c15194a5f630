SELECT * REPLACE (
    if(regexp_full_match(shipping_limit_date, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?'),
       try_strptime(shipping_limit_date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']), NULL) AS shipping_limit_date
)
FROM (SELECT DISTINCT * FROM raw_order_items)
