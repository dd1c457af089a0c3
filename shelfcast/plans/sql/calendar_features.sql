-- uses: demand_panel
SELECT sku, sale_date,
    (isodow(sale_date) - 1)::INT AS dow,
    month(sale_date)::INT AS month,
    (dow >= 5)::INT AS is_weekend,
    (sale_date = last_day(sale_date))::INT AS is_month_end,
    week(sale_date)::INT AS week_of_year,
    coalesce(
        avg(sales) OVER (
            PARTITION BY sku, dow ORDER BY sale_date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
        ),
        avg(sales) OVER (
            PARTITION BY sku ORDER BY sale_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
        )
    ) AS same_dow_mean
FROM demand_panel
