-- uses: usable_forecasts
SELECT run_id, month(sale_date)::INT AS month, strftime(sale_date, '%b') AS month_name,
    count(*) AS n_rows, avg(predicted - sales) AS mean_error,
    100 * avg((predicted > sales)::INT) AS over_pct
FROM usable_forecasts
WHERE sales > 0
GROUP BY ALL
