WITH steps AS (
    SELECT *,
        coalesce(order_status, 'unknown') AS status,
        lag(coalesce(order_status, 'unknown')) OVER (PARTITION BY order_id ORDER BY updated_at, update_id) AS previous
    FROM typed_order_updates
)
SELECT
    order_id,
    count(*) AS updates,
    min(updated_at) AS first_updated_at,
    max(updated_at) AS last_updated_at,
    last(order_status ORDER BY updated_at, update_id) AS order_status,
    string_agg(status, '>' ORDER BY updated_at, update_id) FILTER (status IS DISTINCT FROM previous) AS status_path
FROM steps
GROUP BY order_id
