-- uses: usable_forecasts
SELECT run_id, sale_date, count(*) AS n_rows, avg(error) AS mae,
    CASE WHEN sum(sales) > 0 THEN sum(error) / (sum(sales) + 1e-9) END AS wape,
    avg((predicted = 0)::INT) AS pred_zero_rate,
    avg((sales = 0)::INT) AS actual_zero_rate,
    10 * sum((predicted = 0)::INT - (sales = 0)::INT) > n_rows AS alert
FROM usable_forecasts
GROUP BY run_id, sale_date
