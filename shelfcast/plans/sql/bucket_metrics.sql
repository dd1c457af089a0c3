-- uses: usable_forecasts
SELECT run_id, bucket_no,
    ['0 (zero)', '1–5', '6–15', '16–30', '31–60', '60+'][bucket_no + 1] AS bucket,
    count(*) AS n_rows, avg(sales) AS mean_sales, avg(error) AS mae,
    round_even(100 * mae / greatest(mean_sales, 0.01), 1) AS rel_mae_pct,
    round_even(100 * n_rows / sum(n_rows) OVER (PARTITION BY run_id), 1) AS rows_pct
FROM (
    SELECT *, len(list_filter([0, 5, 15, 30, 60], lambda edge: sales > edge))::INT AS bucket_no
    FROM usable_forecasts
)
GROUP BY run_id, bucket_no
