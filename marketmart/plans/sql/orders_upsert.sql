SELECT DISTINCT ON (order_id) *
FROM (SELECT * FROM silver_orders UNION ALL BY NAME SELECT * FROM typed_order_updates)
ORDER BY order_id, updated_at DESC NULLS LAST, update_id DESC
