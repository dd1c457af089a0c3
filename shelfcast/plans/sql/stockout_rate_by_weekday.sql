-- uses: split_features
SELECT dow, strftime(min(sale_date), '%a') AS dow_name, count(*) AS n_rows,
    count(*) FILTER (potential_oos = 1) AS flagged_days,
    100 * flagged_days / n_rows AS flag_pct,
    (sum(flagged_days) OVER ())::BIGINT AS total_flagged
FROM split_features
WHERE split = 'test'
GROUP BY dow
