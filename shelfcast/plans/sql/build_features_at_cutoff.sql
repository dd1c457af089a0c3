-- uses: build_features
SELECT whole.* REPLACE (
    early.sku_std_vol AS sku_std_vol,
    coalesce(early.sku_avg_volume, 0) AS sku_avg_volume,
    coalesce(early.sku_median_vol, 0) AS sku_median_vol,
    coalesce(early.sku_cv, 0) AS sku_cv,
    coalesce(early.sku_zero_propensity, 0) AS sku_zero_propensity,
    coalesce(early.sku_vol_tier, 0) AS sku_vol_tier,
    ((
        zero_streak BETWEEN 1 AND 5
        AND round(rolling_mean_28, 9) > round(early.sku_avg_volume / 2, 9)
        AND round(price_std_7, 9) < 0.5
    ) IS TRUE)::INT AS potential_oos
)
FROM build_features AS whole
JOIN price_features USING (sku, sale_date)
LEFT JOIN sku_identities AS early ON early.sku = whole.sku AND early.days_left_out = 60
