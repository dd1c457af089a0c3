-- uses: usable_forecasts
SELECT run_id, count(*) AS n_rows,
    avg((predicted = 0)::INT) AS pred_zero_rate,
    avg((sales = 0)::INT) AS actual_zero_rate,
    10 * sum((predicted = 0)::INT - (sales = 0)::INT) > n_rows AS alert
FROM usable_forecasts
GROUP BY run_id
