-- uses: demand_panel
SELECT sku, sale_date, unit_price,
    ln(1 + unit_price) AS log_price,
    unit_price / (avg(unit_price) OVER (PARTITION BY sku) + 1e-6) AS price_vs_avg,
    coalesce(
        stddev_samp(unit_price) OVER (PARTITION BY sku ORDER BY sale_date ROWS 6 PRECEDING), 0
    ) AS price_std_7
FROM demand_panel
