-- uses: evaluate_forecasts, zero_rate_check, sku_wape_summary
WITH results AS (
    SELECT run_id, unnest(map_entries(MAP {
        'mae': model.mae, 'rmse': model.rmse, 'wape': model.wape, 'median_ae': model.med_ae,
        'mae_improvement_pct': round(model.mae_improvement_pct, 2), 'baseline_mae': base.mae,
        'mae_nonzero': nonzero.mae, 'wape_nonzero': nonzero.wape,
        'pred_zero_rate': pred_zero_rate, 'actual_zero_rate': actual_zero_rate,
        'sku_wape_median': sku_wape_median, 'sku_wape_mean': sku_wape_mean
    })) AS entry
    FROM (FROM evaluate_forecasts WHERE label = 'model') AS model
    JOIN (FROM evaluate_forecasts WHERE label = 'baseline') AS base USING (run_id)
    LEFT JOIN (FROM evaluate_forecasts WHERE label = 'model_nonzero') AS nonzero USING (run_id)
    JOIN zero_rate_check USING (run_id)
    JOIN sku_wape_summary USING (run_id)
),
stored AS (
    SELECT run_id, unnest(metrics) AS entry, generate_subscripts(metrics, 1) AS position
    FROM tracked_runs
),
logged AS (
    SELECT run_id, entry.name AS metric, entry.value AS metric_value, position FROM stored
    UNION ALL SELECT run_id, entry.key, round(entry.value, 4), NULL FROM results
)
SELECT run_id, metric, metric_value
FROM logged
WHERE metric IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, metric ORDER BY position DESC NULLS FIRST) = 1
