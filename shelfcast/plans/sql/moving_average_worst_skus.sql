-- uses: split_features
SELECT sku, sum(sales) AS total_sales, sum(abs(sales - rolling_mean_7)) AS total_error,
    total_error / total_sales AS wape,
    row_number() OVER (ORDER BY round(wape, 9) DESC, sku) AS wape_rank
FROM split_features
WHERE split = 'test'
GROUP BY sku
HAVING round(total_sales, 9) >= 10
