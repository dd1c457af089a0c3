-- uses: demand_panel
SELECT sku, sale_date, sales,
    (sale_date - coalesce(
        max(sale_date + 1) FILTER (sales > 0) OVER (
            PARTITION BY sku ORDER BY sale_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ),
        min(sale_date) OVER ()
    ))::INT AS zero_streak,
    zero_streak AS days_since_sale
FROM demand_panel
