-- uses: sku_identities
SELECT * EXCLUDE (days_left_out, sale_days) FROM sku_identities WHERE days_left_out = 0
