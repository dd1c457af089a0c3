-- uses: sku_identities
SELECT whole.sku,
    coalesce(early.sale_days, 0) AS days_before,
    whole.sale_days - days_before AS days_after,
    whole.sku_avg_volume AS avg_full,
    whole.sku_cv AS cv_full,
    whole.sku_vol_tier::INT AS tier_full,
    early.sku_avg_volume AS avg_cutoff,
    early.sku_cv AS cv_cutoff,
    early.sku_vol_tier::INT AS tier_cutoff,
    tier_full IS DISTINCT FROM tier_cutoff AS tier_changed
FROM sku_identities AS whole
LEFT JOIN sku_identities AS early ON early.sku = whole.sku AND early.days_left_out = 60
WHERE whole.days_left_out = 0
