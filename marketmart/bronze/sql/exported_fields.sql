-- One row per field of every export, with the text that CSV holds for it.
SELECT 'orders' AS table_name, column_name, field.*
FROM (UNPIVOT (SELECT {type: typeof(COLUMNS(*)), text: nullif(COLUMNS(*)::VARCHAR, '')} AS "\0" FROM raw_orders)
    ON COLUMNS(*) INTO NAME column_name VALUE field)
UNION ALL
SELECT 'order_items' AS table_name, column_name, field.*
FROM (UNPIVOT (SELECT {type: typeof(COLUMNS(*)), text: nullif(COLUMNS(*)::VARCHAR, '')} AS "\0" FROM raw_order_items)
    ON COLUMNS(*) INTO NAME column_name VALUE field)
UNION ALL
SELECT 'payments' AS table_name, column_name, field.*
FROM (UNPIVOT (SELECT {type: typeof(COLUMNS(*)), text: nullif(COLUMNS(*)::VARCHAR, '')} AS "\0" FROM raw_payments)
    ON COLUMNS(*) INTO NAME column_name VALUE field)
UNION ALL
SELECT 'reviews' AS table_name, column_name, field.*
FROM (UNPIVOT (SELECT {type: typeof(COLUMNS(*)), text: nullif(COLUMNS(*)::VARCHAR, '')} AS "\0" FROM raw_reviews)
    ON COLUMNS(*) INTO NAME column_name VALUE field)
UNION ALL
SELECT 'customers' AS table_name, column_name, field.*
FROM (UNPIVOT (SELECT {type: typeof(COLUMNS(*)), text: nullif(COLUMNS(*)::VARCHAR, '')} AS "\0" FROM raw_customers)
    ON COLUMNS(*) INTO NAME column_name VALUE field)
UNION ALL
SELECT 'sellers' AS table_name, column_name, field.*
FROM (UNPIVOT (SELECT {type: typeof(COLUMNS(*)), text: nullif(COLUMNS(*)::VARCHAR, '')} AS "\0" FROM raw_sellers)
    ON COLUMNS(*) INTO NAME column_name VALUE field)
UNION ALL
SELECT 'products' AS table_name, column_name, field.*
FROM (UNPIVOT (SELECT {type: typeof(COLUMNS(*)), text: nullif(COLUMNS(*)::VARCHAR, '')} AS "\0" FROM raw_products)
    ON COLUMNS(*) INTO NAME column_name VALUE field)
UNION ALL
SELECT 'category_translation' AS table_name, column_name, field.*
FROM (UNPIVOT (SELECT {type: typeof(COLUMNS(*)), text: nullif(COLUMNS(*)::VARCHAR, '')} AS "\0"
    FROM raw_category_translation)
    ON COLUMNS(*) INTO NAME column_name VALUE field)
UNION ALL
SELECT 'geolocation' AS table_name, column_name, field.*
FROM (UNPIVOT (SELECT {type: typeof(COLUMNS(*)), text: nullif(COLUMNS(*)::VARCHAR, '')} AS "\0" FROM raw_geolocation)
    ON COLUMNS(*) INTO NAME column_name VALUE field)
