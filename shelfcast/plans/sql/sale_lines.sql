-- The raw lines that are sales, stripped, with all their other columns.
-- uses: labelled_lines
SELECT * REPLACE (
    bare_invoice_no AS invoice_no, bare_sku AS sku,
    bare_description AS description, bare_country AS country
)
FROM labelled_lines
WHERE reason IS NULL
