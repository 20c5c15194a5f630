SELECT DISTINCT * FROM raw_sellers
