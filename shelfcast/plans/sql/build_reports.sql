-- uses: evaluate_forecasts
SELECT run_id, mae, med_ae, wape, mae_improvement_pct, revenue_error
FROM evaluate_forecasts
JOIN (SELECT run_id, sum(error * price) AS revenue_error FROM usable_forecasts GROUP BY run_id)
    USING (run_id)
WHERE label = 'model'
