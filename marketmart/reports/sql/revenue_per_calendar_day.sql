SELECT calendar_dates.*, coalesce(sales.revenue, 0)::DECIMAL(28, 2) AS revenue
FROM calendar_dates LEFT JOIN (SELECT date, sum(price) AS revenue FROM sold_items GROUP BY date) AS sales USING (date)
