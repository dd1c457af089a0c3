-- uses: split_features
SELECT split, count(*) AS n_rows, avg((sales = 0)::INT) AS zero_rate,
    min(sale_date) AS first_date, max(sale_date) AS last_date
FROM split_features
GROUP BY split
