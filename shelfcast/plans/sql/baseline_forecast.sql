-- uses: split_features
SELECT baseline, count(*) AS n_rows, avg(error) AS mae, sqrt(avg(error ** 2)) AS rmse,
    median(error) AS med_ae,
    sum(error) / (sum(sales) + 1e-9) AS wape,
    avg(error / sales) FILTER (sales > 0) AS mape
FROM (
    SELECT split, sales,
        avg(sales) FILTER (split = 'train' AND sales > 0) OVER () AS baseline,
        abs(sales - baseline) AS error
    FROM split_features
)
WHERE split = 'test' AND baseline IS NOT NULL
GROUP BY baseline
