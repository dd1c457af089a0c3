-- uses: usable_forecasts
WITH volumes AS (
    SELECT *, avg(sales) OVER (PARTITION BY run_id, sku) AS volume FROM usable_forecasts
),
tiered AS (
    SELECT *,
        (1 + len(list_filter(edges, lambda edge: round(volume, 9) > round(edge, 9))))::INT
            AS tier_no
    FROM (
        SELECT *, quantile_cont(volume, [0.25, 0.5, 0.75]) OVER (PARTITION BY run_id) AS edges
        FROM volumes
    )
)
SELECT run_id, tier_no, ['Low', 'Mid-Low', 'Mid-High', 'High'][tier_no] AS tier,
    count(DISTINCT sku) AS n_skus, count(*) AS n_rows,
    100 * sum(error) / (sum(sales) + 1e-9) AS wape_pct,
    100 * sum(sales) / nullif(sum(sum(sales)) OVER (PARTITION BY run_id), 0) AS units_pct
FROM tiered
GROUP BY run_id, tier_no
