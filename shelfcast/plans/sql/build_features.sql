-- uses: stockout_flags, exponential_mean, calendar_features
SELECT sku, sale_date, zero_streaks.sales, sku_std_vol,
    lag_1, lag_7, lag_14, lag_28, rolling_mean_3, rolling_mean_7, rolling_mean_28, ema_7,
    zero_streaks.zero_streak, days_since_sale, recent_momentum, potential_oos,
    sku_avg_volume, sku_median_vol, sku_cv, sku_zero_propensity, sku_vol_tier,
    unit_price, log_price, price_vs_avg,
    dow, month, is_weekend, is_month_end, week_of_year, same_dow_mean
FROM history_features
JOIN exponential_mean USING (sku, sale_date)
JOIN zero_streaks USING (sku, sale_date)
JOIN price_features USING (sku, sale_date)
JOIN calendar_features USING (sku, sale_date)
JOIN stockout_flags USING (sku, sale_date)
JOIN sku_identity USING (sku)
WHERE lag_28 IS NOT NULL
