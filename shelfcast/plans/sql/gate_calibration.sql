-- uses: blended_scores
WITH calls AS (
    SELECT run_id, 'stage1' AS stage, prob_nz AS probability, sales > 0 AS occurred
    FROM blended_scores WHERE validates
    UNION ALL
    SELECT run_id, 'stage2', prob_hi, sales > 5 FROM blended_scores WHERE validates AND sales > 0
)
SELECT run_id, stage,
    (1 + len(list_filter(range(1, 10), lambda tenths: tenths / 10 <= probability)))::INT AS bin_no,
    count(*) AS n_rows, avg(probability) AS mean_prob, avg(occurred::INT) AS observed_rate
FROM calls
GROUP BY ALL
