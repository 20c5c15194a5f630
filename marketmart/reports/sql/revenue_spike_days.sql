SELECT
    today.date AS purchase_date,
    today.revenue,
    if(count(*) = 28, avg(earlier.revenue), NULL) AS baseline,
    (baseline > 0 AND 28 * today.revenue >= 2 * sum(earlier.revenue)) IS TRUE AS is_spike
FROM revenue_per_calendar_day AS today
LEFT JOIN revenue_per_calendar_day AS earlier ON earlier.date BETWEEN today.date - 28 AND today.date - 1
GROUP BY today.date, today.revenue
