-- uses: simple_forecasts
SELECT (days_back // 30)::INT AS fold, method,
    min(sale_date) AS first_date, max(sale_date) AS last_date, count(*) AS n_rows,
    avg(abs(error)) AS mae, sqrt(avg(error ** 2)) AS rmse, avg(error) AS mean_error,
    sum(abs(error)) / (sum(sales) + 1e-9) AS wape
FROM simple_forecasts
GROUP BY fold, method
