-- uses: revenue_at_risk
SELECT run_id,
    (row_number() OVER (PARTITION BY run_id ORDER BY round(rev_error, 9) DESC, sku))::INT
        AS error_rank,
    sku, revenue, rev_error, rev_wape
FROM revenue_at_risk
QUALIFY error_rank <= 20
