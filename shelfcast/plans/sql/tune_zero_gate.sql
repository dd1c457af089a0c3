-- uses: blended_scores
SELECT run_id, step::INT AS step, threshold,
    avg(abs(sales - if(prob_nz >= threshold, demand, 0))) AS mae,
    avg((prob_nz < threshold)::INT) AS pred_zero_rate,
    avg((sales = 0)::INT) AS actual_zero_rate,
    row_number() OVER (PARTITION BY run_id ORDER BY round(mae, 9), threshold) = 1 AS is_best
FROM (
    SELECT *, (step + 4) / 40 AS threshold
    FROM (SELECT *, unnest(range(28)) AS step FROM blended_scores WHERE validates)
)
GROUP BY run_id, step, threshold
