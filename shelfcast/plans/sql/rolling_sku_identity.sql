-- uses: demand_panel
WITH windows AS (
    SELECT sku, sale_date AS as_of,
        count(nullif(sales, 0)) OVER quarter AS sale_days,
        1 - sale_days / 90 AS sku_zero_propensity,
        avg(nullif(sales, 0)) OVER quarter AS sku_avg_volume,
        median(nullif(sales, 0)) OVER quarter AS sku_median_vol,
        coalesce(stddev_samp(nullif(sales, 0)) OVER quarter, 0) / (sku_avg_volume + 1e-6) AS sku_cv
    FROM demand_panel
    WINDOW quarter AS (PARTITION BY sku ORDER BY sale_date ROWS 89 PRECEDING)
    QUALIFY count(*) OVER quarter = 90 AND sale_date = last_day(sale_date)
)
SELECT *,
    CASE
        WHEN round(sku_avg_volume, 9) <= round(quantile_cont(sku_avg_volume, 0.33) OVER skus, 9)
            THEN 0
        WHEN round(sku_avg_volume, 9) <= round(quantile_cont(sku_avg_volume, 0.67) OVER skus, 9)
            THEN 1
        WHEN sale_days > 0 THEN 2
    END::DOUBLE AS sku_vol_tier
FROM windows
WINDOW skus AS (PARTITION BY as_of)
