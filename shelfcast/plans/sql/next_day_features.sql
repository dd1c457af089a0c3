-- uses: demand_panel, sku_identity
WITH series AS (
    SELECT sku, max(sale_date) + 1 AS sale_date,
        list(sales ORDER BY sale_date DESC) AS units,
        list(unit_price ORDER BY sale_date DESC) AS prices
    FROM demand_panel
    GROUP BY sku
)
SELECT sku, sale_date,
    units[1] AS lag_1, units[7] AS lag_7, units[14] AS lag_14, units[28] AS lag_28,
    list_avg(units[:3]) AS rolling_mean_3,
    list_avg(units[:7]) AS rolling_mean_7,
    list_avg(units[:28]) AS rolling_mean_28,
    list_sum(list_transform(units, lambda sold, days_ago: sold * 0.75 ** days_ago))
        / list_sum(list_transform(units, lambda sold, days_ago: 0.75 ** days_ago)) AS ema_7,
    (list_position(list_transform(units, lambda sold: sold > 0), true) - 1)::INT AS zero_streak,
    zero_streak AS days_since_sale,
    rolling_mean_3 / (rolling_mean_28 + 1e-6) AS recent_momentum,
    (
        zero_streak BETWEEN 1 AND 5
        AND round(rolling_mean_28, 9) > round(sku_avg_volume / 2, 9)
        AND round(list_stddev_samp(prices[:1] || prices[:6]), 9) < 0.5
    )::INT AS potential_oos,
    sku_avg_volume, sku_median_vol, sku_cv, sku_zero_propensity, sku_vol_tier,
    prices[1] AS unit_price,
    ln(1 + unit_price) AS log_price,
    unit_price / (list_avg(prices) + 1e-6) AS price_vs_avg,
    (isodow(sale_date) - 1)::INT AS dow,
    month(sale_date)::INT AS month,
    (dow >= 5)::INT AS is_weekend,
    (sale_date = last_day(sale_date))::INT AS is_month_end,
    week(sale_date)::INT AS week_of_year,
    (units[7] + units[14] + units[21] + units[28]) / 4 AS same_dow_mean
FROM series JOIN sku_identity USING (sku)
