-- uses: sku_eligibility
SELECT skus.sku, active_days, is_eligible, first_sale, last_sale, unit_price AS last_price,
    (max(last_sale) OVER () - last_sale)::INT AS zero_streak
FROM sku_eligibility AS skus
JOIN daily_sales ON daily_sales.sku = skus.sku AND sale_date = last_sale
