-- uses: sale_lines
SELECT invoice_no, sku, invoice_ts, quantity,
    quantile_cont(quantity, 0.99) OVER (PARTITION BY sku) AS cap,
    least(quantity, cap) AS capped_quantity
FROM sale_lines
