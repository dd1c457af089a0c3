-- The first and last day on which any SKU sold.
-- uses: daily_sales
SELECT min(sale_date) AS first_day, max(sale_date) AS last_day,
    (last_day - first_day + 1)::INT AS total_days
FROM daily_sales
