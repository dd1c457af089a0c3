-- uses: sku_eligibility
WITH sku_days AS (
    SELECT sku, (SELECT first_day FROM sales_calendar) + day_no::INT AS sale_date
    FROM (SELECT sku, unnest(range(total_days)) AS day_no FROM sku_eligibility WHERE is_eligible)
)
SELECT sku, sale_date,
    coalesce(sales, 0) AS sales,
    coalesce(
        last_value(unit_price IGNORE NULLS) OVER (PARTITION BY sku ORDER BY sale_date),
        min_by(unit_price, sale_date) OVER (PARTITION BY sku)
    ) AS unit_price
FROM sku_days LEFT JOIN daily_sales USING (sku, sale_date)
