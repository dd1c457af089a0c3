-- uses: usable_forecasts
SELECT run_id, sku, sum(sales) AS total_sales, sum(error) AS total_error,
    total_error / total_sales AS wape,
    row_number() OVER (PARTITION BY run_id ORDER BY round(wape, 9) DESC, sku) AS wape_rank
FROM usable_forecasts
GROUP BY run_id, sku
HAVING round(total_sales, 9) >= 10
