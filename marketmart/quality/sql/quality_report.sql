WITH per_order AS (
    SELECT count(DISTINCT review_score) AS scores,
        any_value(total_payment_value) - sum(price + freight_value) AS balance
    FROM gold_fact_order_items
    GROUP BY order_id
), results (check_name, result, expected) AS (
    SELECT 'orphan_customers', count(*), 'zero'
        FROM gold_fact_order_items WHERE customer_key NOT IN (SELECT customer_key FROM gold_dim_customer)
    UNION ALL SELECT 'orphan_sellers', count(*), 'zero'
        FROM gold_fact_order_items WHERE seller_key NOT IN (SELECT seller_key FROM gold_dim_seller)
    UNION ALL SELECT 'orphan_products', count(*), 'zero'
        FROM gold_fact_order_items WHERE product_key NOT IN (SELECT product_key FROM gold_dim_product)
    UNION ALL SELECT 'orphan_dates', count(*), 'zero'
        FROM gold_fact_order_items WHERE order_date_key NOT IN (SELECT date_key FROM calendar_dates)
    UNION ALL SELECT 'duplicate_customer_keys', count(*), 'zero'
        FROM (SELECT count(*) AS copies FROM gold_dim_customer GROUP BY customer_key) WHERE copies > 1
    UNION ALL SELECT 'duplicate_seller_keys', count(*), 'zero'
        FROM (SELECT count(*) AS copies FROM gold_dim_seller GROUP BY seller_key) WHERE copies > 1
    UNION ALL SELECT 'duplicate_product_keys', count(*), 'zero'
        FROM (SELECT count(*) AS copies FROM gold_dim_product GROUP BY product_key) WHERE copies > 1
    UNION ALL SELECT 'duplicate_date_keys', count(*), 'zero'
        FROM (SELECT count(*) AS copies FROM calendar_dates GROUP BY date_key) WHERE copies > 1
    UNION ALL SELECT 'duplicate_zip_prefixes', count(*), 'zero'
        FROM (SELECT count(*) AS copies FROM gold_dim_location GROUP BY zip_code_prefix) WHERE copies > 1
    UNION ALL SELECT 'negative_amounts', count(*), 'zero'
        FROM gold_fact_order_items WHERE least(price, freight_value, total_payment_value) < 0
    UNION ALL SELECT 'invalid_review_scores', count(*), 'zero'
        FROM gold_fact_order_items WHERE review_score NOT IN (1, 2, 3, 4, 5)
    UNION ALL SELECT 'negative_delivery_days', count(*), 'zero'
        FROM gold_fact_order_items WHERE delivery_days < 0
    UNION ALL SELECT 'row_count_mismatch', abs(count(*) - (SELECT count(*) FROM silver_order_items)), 'zero'
        FROM gold_fact_order_items
    UNION ALL SELECT 'multiple_review_scores', count(*), 'zero'
        FROM per_order WHERE scores > 1
    UNION ALL SELECT 'customers_without_geo', count(*), 'known'
        FROM gold_dim_customer WHERE customer_latitude + customer_longitude IS NULL
    UNION ALL SELECT 'customers_out_of_bounds', count(*), 'known'
        FROM gold_dim_customer
        WHERE NOT (customer_latitude BETWEEN -35 AND 6 AND customer_longitude BETWEEN -75 AND -30)
    UNION ALL SELECT 'sellers_without_geo', count(*), 'known'
        FROM gold_dim_seller WHERE seller_latitude + seller_longitude IS NULL
    UNION ALL SELECT 'sellers_out_of_bounds', count(*), 'known'
        FROM gold_dim_seller WHERE NOT (seller_latitude BETWEEN -35 AND 6 AND seller_longitude BETWEEN -75 AND -30)
    UNION ALL SELECT 'payment_discrepancies', count(*), 'known'
        FROM per_order WHERE abs(balance) > 0.01
    UNION ALL SELECT 'late_delivery_percent',
        floor(10000 * sum(is_late_delivery) / nullif(sum(is_delivered), 0) + 0.5) / 100, 'monitor'
        FROM gold_fact_order_items
)
SELECT check_name, result::DECIMAL(18, 2) AS result_count, expected,
    (expected = 'zero' AND result > 0)::INT AS is_critical
FROM results
