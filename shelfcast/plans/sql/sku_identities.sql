-- Each eligible SKU's identity over all its sale days (days_left_out 0) and without the last 60.
-- uses: sku_eligibility
WITH volumes AS (
    SELECT sku, days_left_out,
        count(*) AS sale_days,
        avg(sales) AS sku_avg_volume,
        median(sales) AS sku_median_vol,
        coalesce(stddev_samp(sales), 0) AS sku_std_vol,
        sku_std_vol / (sku_avg_volume + 1e-6) AS sku_cv,
        any_value(1 - active_days / total_days) AS sku_zero_propensity
    FROM (SELECT *, unnest([0, 60]) AS days_left_out FROM sku_eligibility WHERE is_eligible)
    JOIN daily_sales USING (sku)
    WHERE sale_date <= (SELECT last_day FROM sales_calendar) - days_left_out
    GROUP BY sku, days_left_out
)
SELECT *,
    CASE
        WHEN round(sku_avg_volume, 9) <= round(quantile_cont(sku_avg_volume, 0.33) OVER skus, 9)
            THEN 0
        WHEN round(sku_avg_volume, 9) <= round(quantile_cont(sku_avg_volume, 0.67) OVER skus, 9)
            THEN 1
        ELSE 2
    END::DOUBLE AS sku_vol_tier
FROM volumes
WINDOW skus AS (PARTITION BY days_left_out)
