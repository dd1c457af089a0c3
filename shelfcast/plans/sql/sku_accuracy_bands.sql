-- uses: usable_forecasts
WITH skus AS (
    SELECT run_id, sku, avg(sales) AS avg_sales, avg((sales = 0)::INT) AS zero_rate,
        sum(sales) AS total_sales, sum(error) AS total_error,
        total_error / (total_sales + 1e-6) AS wape,
        quantile_cont(wape, [0.25, 0.5, 0.75]) OVER (PARTITION BY run_id) AS edges
    FROM usable_forecasts
    GROUP BY run_id, sku
    HAVING round(avg_sales, 12) > 0.1
)
SELECT * EXCLUDE (edges),
    (1 + len(list_filter(edges, lambda edge: round(wape, 12) > round(edge, 12))))::INT AS band
FROM skus
