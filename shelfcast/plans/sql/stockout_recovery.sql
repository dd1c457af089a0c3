-- uses: split_features
WITH test_days AS (
    SELECT *, sale_date > min(sale_date) OVER () AS is_after_first
    FROM split_features
    WHERE split = 'test'
),
around AS (
    SELECT potential_oos, sales,
        avg(sales) FILTER (is_after_first) OVER (days ROWS BETWEEN 5 PRECEDING AND 1 FOLLOWING)
            AS next7,
        avg(sales) OVER (days ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING) AS forward7
    FROM test_days
    WINDOW days AS (PARTITION BY sku ORDER BY sale_date)
)
SELECT potential_oos, count(*) AS zero_days,
    avg(next7) AS mean_next7, avg(forward7) AS mean_forward7
FROM around
WHERE sales = 0
GROUP BY potential_oos
