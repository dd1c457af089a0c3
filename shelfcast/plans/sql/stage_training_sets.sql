-- uses: split_features
WITH days AS (
    SELECT sku, sale_date, split, sales, sku_avg_volume, round(sales, 9) > 5 AS is_high
    FROM split_features
    WHERE split <> 'test'
),
examples AS (
    SELECT 'stage1' AS stage, (sales > 0)::DOUBLE AS label, * FROM days
    UNION ALL SELECT 'stage2', is_high::DOUBLE, * FROM days WHERE sales > 0
    UNION ALL SELECT 'stage3a', ln(1 + sales), * FROM days WHERE is_high
    UNION ALL SELECT 'stage3b', sales, * FROM days WHERE sales > 0 AND NOT is_high
)
SELECT stage, sku, sale_date, split, label,
    CASE
        WHEN split = 'val' OR stage = 'stage3b' THEN 1
        WHEN stage = 'stage3a' THEN ln(1 + sku_avg_volume)
        ELSE max(label_rows) OVER (PARTITION BY stage, split) / label_rows
    END AS weight
FROM (SELECT *, count(*) OVER (PARTITION BY stage, split, label) AS label_rows FROM examples)
