-- uses: stockout_flags
WITH days AS (
    SELECT *, potential_oos = 1 AND sales = 0 AS is_suspect,
        count(*) FILTER (NOT is_suspect) OVER (PARTITION BY sku ORDER BY sale_date) AS stretch,
        min(sale_date) FILTER (sales > 0) OVER (PARTITION BY sku ORDER BY sale_date DESC)
            AS next_sale
    FROM stockout_flags JOIN demand_panel USING (sku, sale_date)
)
SELECT sku, min(sale_date) AS start_date, max(sale_date) AS end_date, count(*)::INT AS n_days,
    sum(recent_demand) AS missed_units,
    sum(recent_demand * unit_price) AS missed_revenue,
    max(next_sale) AS next_sale_date
FROM days
WHERE is_suspect
GROUP BY sku, stretch
