WITH loads AS (
    SELECT n::INT AS load_number, n < 3 OR passed AS gate_passed, if(gate_passed, n, 2) AS published
    FROM quality_gate, range(1, 4) numbers (n)
),
facts AS (
    SELECT 1 AS published, * FROM gold_fact_order_items
    UNION ALL SELECT 2, * FROM fact_incremental_refresh
    UNION ALL SELECT 3, * FROM gold_fact_order_items
),
sound AS (
    SELECT published, count(*) AS items, count(DISTINCT (order_id, product_key, seller_key)) AS lines, sum(price) AS sold
    FROM facts
    WHERE (least(price, freight_value, total_payment_value, delivery_days) < 0 OR review_score NOT BETWEEN 1 AND 5)
        IS NOT TRUE
    GROUP BY published
),
sizes AS (SELECT * FROM derived_table_sizes UNION ALL SELECT 'gold', 'order_lines', NULL)
SELECT load_number, layer, table_name, gate_passed,
    CASE
        WHEN table_name = 'fact_order_items' THEN coalesce(items, 0)
        WHEN table_name = 'order_lines' THEN coalesce(lines, 0)
        WHEN table_name = 'orders' AND load_number = 2 THEN (SELECT count(*) FROM orders_upsert)
        ELSE row_count
    END AS row_count,
    CASE
        WHEN table_name IN ('fact_order_items', 'order_lines') THEN coalesce(sold, 0)
        WHEN table_name = 'order_items' THEN (SELECT coalesce(sum(price), 0) FROM silver_order_items)
    END::DECIMAL(28, 2) AS revenue
FROM loads
LEFT JOIN sound USING (published), sizes
