-- uses: sku_wape_ranking
SELECT run_id, count(wape) AS n_skus, median(wape) AS sku_wape_median, avg(wape) AS sku_wape_mean,
    count(*) FILTER (round(wape, 9) > 1) AS n_over_100
FROM (SELECT DISTINCT run_id FROM usable_forecasts) LEFT JOIN sku_wape_ranking USING (run_id)
GROUP BY run_id
