SELECT DISTINCT * FROM raw_category_translation
