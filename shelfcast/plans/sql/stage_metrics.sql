-- uses: tune_zero_gate
SELECT run_id, count(*) AS n_rows, threshold,
    any_value(mae) AS val_mae,
    sum(abs(sales - if(prob_nz >= threshold, demand, 0))) / (sum(sales) + 1e-9) AS val_wape,
    avg(((prob_nz >= threshold) = (sales > 0))::INT) AS s1_val_accuracy,
    avg(abs(sales - hi)) FILTER (sales > 5) AS s3a_val_mae,
    avg(abs(sales - lo_clipped)) FILTER (sales > 0 AND sales <= 5) AS s3b_val_mae
FROM blended_scores JOIN tune_zero_gate USING (run_id)
WHERE validates AND is_best
GROUP BY run_id, threshold
