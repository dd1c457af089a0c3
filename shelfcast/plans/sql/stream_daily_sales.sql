-- uses: sale_lines
-- raw_lines: lines_with_feed
SELECT sku, sale_date, sum(least(quantity, cap)) AS sales, avg(unit_price) AS unit_price,
    count(*) AS n_lines
FROM (
    SELECT *, quantile_cont(quantity, 0.99) FILTER (line_id IS NULL) OVER (PARTITION BY sku) AS cap
    FROM sale_lines
)
WHERE line_id IS NOT NULL
GROUP BY sku, sale_date
