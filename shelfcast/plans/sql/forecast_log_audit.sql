-- uses: usable_forecasts
SELECT run_id, count(DISTINCT sku) AS n_skus,
    min(sale_date) AS first_date, max(sale_date) AS last_date,
    count(*) - count(DISTINCT (sku, sale_date)) AS copied_rows,
    coalesce(any_value(n_usable), 0) AS usable_rows,
    count(*) - copied_rows - usable_rows AS unusable_rows,
    n_skus * (last_date - first_date + 1) - usable_rows - unusable_rows AS missing_rows,
    usable_rows / (usable_rows + unusable_rows + missing_rows) AS coverage
FROM forecast_log
LEFT JOIN (SELECT run_id, count(*) AS n_usable FROM usable_forecasts GROUP BY run_id) USING (run_id)
GROUP BY run_id
