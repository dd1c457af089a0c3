-- uses: usable_forecasts
WITH errors AS (
    SELECT run_id, 'model' AS label, sales, error FROM usable_forecasts
    UNION ALL SELECT run_id, 'baseline', sales, abs(sales - baseline) FROM usable_forecasts
    UNION ALL SELECT run_id, 'model_nonzero', sales, error FROM usable_forecasts WHERE sales > 0
),
metrics AS (
    SELECT run_id, label, count(*) AS n_rows, avg(error) AS mae, sqrt(avg(error ** 2)) AS rmse,
        median(error) AS med_ae,
        sum(error) / (sum(sales) + 1e-9) AS wape,
        avg(error / sales) FILTER (sales > 0) AS mape
    FROM errors
    GROUP BY run_id, label
)
SELECT metrics.*,
    CASE WHEN metrics.label = 'model' THEN 100 * (base.mae - metrics.mae) / nullif(base.mae, 0) END
        AS mae_improvement_pct
FROM metrics JOIN metrics AS base ON base.run_id = metrics.run_id AND base.label = 'baseline'
