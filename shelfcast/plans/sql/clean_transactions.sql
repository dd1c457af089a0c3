-- uses: sale_lines
SELECT invoice_no, sku, description, quantity, invoice_ts, unit_price, customer_id, country
FROM sale_lines
