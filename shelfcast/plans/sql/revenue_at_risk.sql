-- uses: usable_forecasts
SELECT run_id, sku, sum(sales * price) AS revenue, sum(error * price) AS rev_error,
    rev_error / (revenue + 1e-6) AS rev_wape
FROM usable_forecasts
GROUP BY run_id, sku
HAVING round(revenue, 9) > 50
