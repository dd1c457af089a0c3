-- uses: sale_lines
-- raw_lines: read_csv_records
SELECT file_name, line_no, invoice_no, sku, description, quantity, invoice_ts, unit_price,
    customer_id, country
FROM sale_lines
