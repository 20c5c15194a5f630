SELECT
    day::DATE AS date,
    strftime(day, '%Y%m%d')::INT AS date_key,
    year(day)::INT AS year,
    month(day)::INT AS month,
    monthname(day) AS month_name,
    quarter(day)::INT AS quarter,
    dayname(day) AS weekday_name,
    (dayname(day) IN ('Saturday', 'Sunday'))::INT AS is_weekend,
    dayofmonth(day)::INT AS day_of_month
FROM generate_series(TIMESTAMP '1990-01-01', TIMESTAMP '2049-12-31', INTERVAL 1 DAY) AS days (day)
