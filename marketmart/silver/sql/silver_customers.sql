SELECT DISTINCT * FROM raw_customers
