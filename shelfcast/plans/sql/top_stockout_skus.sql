-- uses: split_features
SELECT (row_number() OVER (ORDER BY flag_pct DESC, sku))::INT AS flag_rank, *
FROM (
    SELECT sku, sum(potential_oos)::BIGINT AS flagged_days, 100 * avg(potential_oos) AS flag_pct
    FROM split_features
    WHERE split = 'test'
    GROUP BY sku
)
QUALIFY flag_rank <= 15
