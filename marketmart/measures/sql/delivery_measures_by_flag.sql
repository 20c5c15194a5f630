WITH slices AS (
    SELECT year, is_delivered, is_late_delivery,
        count(*) AS total_items_sold, nullif(count(delivery_days), 0) AS delivered_items
    FROM sold_items
    GROUP BY ALL
), counted AS (
    SELECT *,
        (SELECT nullif(count(*), 0) FROM sold_items AS item
         WHERE item.year = slices.year AND item.is_late_delivery = slices.is_late_delivery AND item.is_delivered = 1)
            AS total_delivered,
        (SELECT nullif(count(*), 0) FROM sold_items AS item
         WHERE item.year = slices.year AND item.is_delivered = slices.is_delivered AND item.is_late_delivery = 1)
             AS late
    FROM slices
)
SELECT * EXCLUDE (late), late / total_delivered AS late_delivery_rate,
    1 - coalesce(late_delivery_rate, 0) AS on_time_delivery_rate
FROM counted
