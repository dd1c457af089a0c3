-- uses: demand_panel
SELECT sku, sale_date,
    lag(sales, 1) OVER days AS lag_1,
    lag(sales, 7) OVER days AS lag_7,
    lag(sales, 14) OVER days AS lag_14,
    lag(sales, 28) OVER days AS lag_28,
    avg(sales) OVER (days ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_mean_3,
    avg(sales) OVER (days ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_mean_7,
    avg(sales) OVER (days ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS rolling_mean_28,
    rolling_mean_3 / (rolling_mean_28 + 1e-6) AS recent_momentum
FROM demand_panel
WINDOW days AS (PARTITION BY sku ORDER BY sale_date)
