-- uses: tune_zero_gate
SELECT run_id, sku, sale_date,
    coalesce(best, 0.5) AS threshold,
    if(prob_nz >= threshold, demand, 0) AS predicted,
    CASE WHEN isfinite(sales) THEN abs(sales - predicted) END AS abs_error
FROM blended_scores
LEFT JOIN (SELECT run_id, threshold AS best FROM tune_zero_gate WHERE is_best) USING (run_id)
WHERE split = 'test'
