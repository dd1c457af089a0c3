-- uses: usable_forecasts
WITH skus AS (
    SELECT run_id, sku, avg(sales) AS avg_sales, avg((sales = 0)::INT) AS zero_rate,
        median(zero_rate) OVER (PARTITION BY run_id) AS zero_divider,
        exp(median(ln(avg_sales)) OVER (PARTITION BY run_id)) AS volume_divider
    FROM usable_forecasts
    GROUP BY run_id, sku
    HAVING round(avg_sales, 9) > 0.1
)
SELECT *,
    CASE WHEN round(zero_rate, 9) > round(zero_divider, 9)
        THEN if(round(avg_sales, 9) > round(volume_divider, 9), 'spiky', 'slow mover')
        ELSE if(round(avg_sales, 9) > round(volume_divider, 9), 'fast mover', 'staple')
    END AS segment
FROM skus
