-- uses: labelled_lines
SELECT invoice_no, sku, description, quantity, invoice_date, unit_price, customer_id, country,
    reason
FROM labelled_lines
WHERE reason IS NOT NULL
