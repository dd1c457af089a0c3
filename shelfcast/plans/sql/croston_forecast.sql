-- uses: demand_panel
WITH sale_days AS (
    SELECT sku, sale_date, sales,
        (sale_date - coalesce(
            lag(sale_date) OVER (PARTITION BY sku ORDER BY sale_date),
            (SELECT first_day - 1 FROM sales_calendar)
        ))::DOUBLE AS gap
    FROM demand_panel
    WHERE sales > 0
),
estimates AS (
    SELECT sku, sale_date,
        list_reduce(list(sales) OVER so_far, lambda old, new: 0.9 * old + 0.1 * new) AS sale_size,
        list_reduce(list(gap) OVER so_far, lambda old, new: 0.9 * old + 0.1 * new) AS sale_gap
    FROM sale_days
    WINDOW so_far AS (PARTITION BY sku ORDER BY sale_date)
)
SELECT day.sku, day.sale_date, sales, sale_size, sale_gap,
    coalesce(sale_size / sale_gap, 0) AS predicted
FROM demand_panel AS day
ASOF LEFT JOIN estimates ON day.sku = estimates.sku AND day.sale_date > estimates.sale_date
WHERE day.sale_date > (SELECT last_day - 30 FROM sales_calendar)
