-- uses: usable_forecasts
WITH runs AS (
    SELECT run_id, row_number() OVER (ORDER BY started_at DESC, run_id DESC) AS age
    FROM tracked_runs SEMI JOIN usable_forecasts USING (run_id)
),
days AS (SELECT * FROM usable_forecasts JOIN runs USING (run_id))
SELECT sku, older.run_id AS old_run_id, newer.run_id AS new_run_id, count(*) AS n_days,
    avg(older.error) AS old_mae, avg(newer.error) AS new_mae,
    CASE sign(round(new_mae, 9) - round(old_mae, 9))
        WHEN -1 THEN 'new' WHEN 1 THEN 'old' ELSE 'tie'
    END AS winner
FROM days AS older JOIN days AS newer USING (sku, sale_date)
WHERE older.age = 2 AND newer.age = 1
GROUP BY sku, older.run_id, newer.run_id
