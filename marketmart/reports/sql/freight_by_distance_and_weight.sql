WITH routes AS (
    SELECT *,
        2 * 6371 * asin(sqrt(
            pow(sin(radians(customer_latitude - seller_latitude) / 2), 2)
            + cos(radians(seller_latitude)) * cos(radians(customer_latitude))
                * pow(sin(radians(customer_longitude - seller_longitude) / 2), 2)
        )) AS km
    FROM sold_items
)
SELECT
    list_max([bound FOR bound IN [0, 100, 500, 1000, 2000] IF bound <= km]) AS distance_from_km,
    list_max([bound FOR bound IN [0, 500, 2000, 10000] IF bound <= product_weight_g]) AS weight_from_g,
    count(*) AS items,
    avg(km) AS average_distance_km,
    avg(freight_value) AS average_freight,
    avg(delivery_days) AS average_delivery_days
FROM routes
GROUP BY distance_from_km, weight_from_g
