-- uses: history_features, zero_streaks, price_features, sku_identity
SELECT sku, sale_date, zero_streak,
    CASE WHEN lag_7 IS NOT NULL THEN rolling_mean_28 END AS recent_demand,
    price_std_7,
    ((
        zero_streak BETWEEN 1 AND 5
        AND round(recent_demand, 9) > round(sku_avg_volume / 2, 9)
        AND round(price_std_7, 9) < 0.5
    ) IS TRUE)::INT AS potential_oos
FROM history_features
JOIN zero_streaks USING (sku, sale_date)
JOIN price_features USING (sku, sale_date)
JOIN sku_identity USING (sku)
