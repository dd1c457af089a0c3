-- uses: tune_zero_gate
WITH gated AS (
    SELECT *,
        prob_nz >= coalesce(best, 0.5) AS is_open,
        if(is_open, demand, 0) AS predicted,
        len(list_filter([0, 5, 15, 30, 60], lambda edge: round(demand, 9) > edge)) AS bucket
    FROM blended_scores
    LEFT JOIN (SELECT run_id, threshold AS best FROM tune_zero_gate WHERE is_best) USING (run_id)
),
peers AS (
    SELECT run_id, is_open, bucket, count(*) AS n,
        quantile_cont(sales - predicted, [0.05, 0.95]) AS margins
    FROM gated
    WHERE validates
    GROUP BY ALL
)
SELECT run_id, sku, sale_date, predicted,
    coalesce(n, 0) AS n_peers,
    CASE WHEN n > 0 THEN greatest(predicted + margins[1], 0) END AS lower_bound,
    CASE WHEN n > 0 THEN greatest(predicted + margins[2], 0) END AS upper_bound,
    CASE WHEN isfinite(sales)
        THEN round(sales, 9) BETWEEN round(lower_bound, 9) AND round(upper_bound, 9)
    END AS covered
FROM gated LEFT JOIN peers USING (run_id, is_open, bucket)
WHERE split = 'test'
