-- uses: simple_forecasts
SELECT sku, method,
    avg(abs(error)) FILTER (split = 'val') AS val_mae,
    avg(abs(error)) FILTER (split = 'test') AS test_mae,
    sum(abs(error)) FILTER (split = 'test') / nullif(sum(sales) FILTER (split = 'test'), 0)
        AS test_wape
FROM simple_forecasts
WHERE method <> 'zero'
GROUP BY sku, method, position
HAVING val_mae IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY round(val_mae, 9), position) = 1
