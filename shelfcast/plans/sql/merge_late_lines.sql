-- uses: daily_sales
-- raw_lines: lines_with_feed
WITH before_feed AS (
    SELECT sku, sale_date, sum(least(quantity, cap)) AS old_sales, count(*) AS old_lines
    FROM (
        SELECT *, quantile_cont(quantity, 0.99) OVER (PARTITION BY sku) AS cap
        FROM sale_lines
        WHERE line_id IS NULL
    )
    GROUP BY sku, sale_date
)
SELECT daily_sales.*,
    CASE
        WHEN old_lines IS NULL THEN 'inserted'
        WHEN old_lines <> n_lines OR abs(old_sales - sales) > 1e-6 THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM daily_sales LEFT JOIN before_feed USING (sku, sale_date)
