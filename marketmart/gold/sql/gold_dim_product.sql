SELECT
    row_number() OVER (ORDER BY product_id) AS product_key,
    product_id,
    coalesce(product_category_name_english[:50], 'unknown') AS product_category,
    product_weight_g, product_length_cm, product_height_cm, product_width_cm
FROM silver_products LEFT JOIN silver_category_translation USING (product_category_name)
