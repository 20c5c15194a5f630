SELECT
    month_name, weekday_name,
    count(*) AS days,
    sum(revenue)::DECIMAL(28, 2) AS revenue,
    avg(revenue) AS daily_revenue,
    avg(revenue) / (SELECT nullif(avg(revenue), 0) FROM revenue_per_calendar_day) AS seasonal_index
FROM revenue_per_calendar_day
GROUP BY month_name, weekday_name
