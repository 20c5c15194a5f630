SELECT
    estimate_accuracy_bucket,
    bucket_sort_order,
    nullif(count(delivery_days), 0) AS delivered_items,
    avg(estimate_accuracy_days) AS avg_estimate_accuracy_days
FROM sold_items
WHERE is_delivered = 1
GROUP BY estimate_accuracy_bucket, bucket_sort_order
UNION ALL
SELECT 'All', 0, nullif(count(delivery_days), 0), avg(estimate_accuracy_days) FROM sold_items
