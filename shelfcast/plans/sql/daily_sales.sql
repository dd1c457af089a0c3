-- uses: sale_lines
SELECT sku, sale_date,
    sum(least(quantity, cap)) AS sales,
    avg(unit_price) AS unit_price,
    count(*) AS n_lines
FROM (SELECT *, quantile_cont(quantity, 0.99) OVER (PARTITION BY sku) AS cap FROM sale_lines)
GROUP BY sku, sale_date
