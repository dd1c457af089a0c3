-- uses: revenue_at_risk
SELECT run_id, count(*) AS n_skus, sum(revenue) AS total_revenue, sum(rev_error) AS total_error,
    100 * total_error / total_revenue AS rev_wape_pct, median(rev_wape) AS median_rev_wape
FROM revenue_at_risk
GROUP BY run_id
