-- uses: sale_lines
SELECT (SELECT count(*) FROM raw_lines) AS raw_rows,
    count(*) AS clean_rows,
    (SELECT count(reason) FROM labelled_lines) AS removed_rows,
    (SELECT round(avg((reason IS NOT NULL)::INT), 4) FROM labelled_lines) AS cancellation_rate,
    min(sale_date) AS first_date,
    max(sale_date) AS last_date,
    count(DISTINCT sku) AS n_skus,
    count(DISTINCT country) AS n_countries
FROM sale_lines
