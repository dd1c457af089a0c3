-- uses: daily_sales
WITH calendar AS (SELECT max(sale_date) AS last_day FROM daily_sales),
ends AS (
    SELECT sku, unnest(range(any_value(last_day) - min(sale_date) - 5)) AS days_ago
    FROM daily_sales, calendar
    GROUP BY sku
),
sums AS (
    SELECT sku, last_day - sale_date - later AS days_ago, sum(sales) AS sold
    FROM daily_sales, calendar, range(7) AS lead_time(later)
    GROUP BY ALL
),
windows AS (
    SELECT sku, days_ago, coalesce(sold, 0) AS demand FROM ends LEFT JOIN sums USING (sku, days_ago)
),
levels AS (
    SELECT sku, count(*) AS n, avg(demand) AS mean_demand, quantile_cont(demand, 0.95) AS reorder_level
    FROM windows
    WHERE days_ago >= 30
    GROUP BY sku
),
tested AS (
    SELECT sku,
        count(*) FILTER (round(demand, 9) > round(reorder_level, 9)) AS short_windows,
        greatest(max(demand - reorder_level), 0) AS max_shortfall
    FROM windows JOIN levels USING (sku)
    WHERE days_ago < 24
    GROUP BY sku
)
SELECT sku, coalesce(n, 0) AS n_windows, mean_demand, reorder_level, short_windows, max_shortfall
FROM (SELECT DISTINCT sku FROM daily_sales) LEFT JOIN levels USING (sku) LEFT JOIN tested USING (sku)
