SELECT DISTINCT * FROM raw_payments
