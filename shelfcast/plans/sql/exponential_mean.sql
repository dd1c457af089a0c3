-- uses: demand_panel
SELECT sku, sale_date, sales,
    list_sum(list_transform(earlier, lambda units, day_no: units * 0.75 ** (len(earlier) - day_no)))
        / (4 * (1 - 0.75 ** len(earlier))) AS ema_7
FROM (
    SELECT *,
        list(sales) OVER (
            PARTITION BY sku ORDER BY sale_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS earlier
    FROM demand_panel
)
