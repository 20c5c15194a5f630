WITH cohorts AS (
    SELECT customer_id, date_trunc('month', min(date))::DATE AS cohort_month FROM sold_items GROUP BY customer_id
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_customers FROM cohorts GROUP BY cohort_month
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, date)::INT AS months_since,
    count(DISTINCT customer_id) AS active_customers,
    cohort_customers,
    active_customers / cohort_customers AS retention,
    sum(price)::DECIMAL(28, 2) AS revenue
FROM sold_items JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_customers
