-- uses: blended_scores
SELECT run_id, sku, sale_date, split, hi, lo_clipped, demand FROM blended_scores
