-- One row per feature row and simple method, with the methods numbered in their order.
-- uses: split_features
SELECT sku, sale_date, days_back, split, sales,
    unnest(range(7)) AS position,
    unnest([
        'lag_1', 'lag_7', 'rolling_mean_7', 'rolling_mean_28', 'ema_7', 'same_dow_mean', 'zero'
    ]) AS method,
    unnest([lag_1, lag_7, rolling_mean_7, rolling_mean_28, ema_7, same_dow_mean, 0]) - sales
        AS error
FROM split_features
