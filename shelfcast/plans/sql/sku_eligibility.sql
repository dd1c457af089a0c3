-- uses: sales_calendar
SELECT sku,
    count(*) AS active_days,
    min(sale_date) AS first_sale,
    max(sale_date) AS last_sale,
    sum(sales) AS total_sales,
    active_days >= 30 AS is_eligible,
    (SELECT total_days FROM sales_calendar) AS total_days,
    100 * total_sales / sum(total_sales) OVER () AS sales_pct
FROM daily_sales
GROUP BY sku
