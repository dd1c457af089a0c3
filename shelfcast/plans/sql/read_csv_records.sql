-- uses: export_lines
SELECT file_name, line_no,
    fields[list_position(names, 'InvoiceNo')] AS invoice_no,
    fields[list_position(names, 'StockCode')] AS sku,
    fields[list_position(names, 'Description')] AS description,
    try_cast(
        regexp_extract(fields[list_position(names, 'Quantity')], '^[+-]?[\d.]+$') AS DOUBLE
    ) AS quantity,
    fields[list_position(names, 'InvoiceDate')] AS invoice_date,
    try_cast(
        regexp_extract(fields[list_position(names, 'UnitPrice')], '^[+-]?[\d.]+$') AS DOUBLE
    ) AS unit_price,
    fields[list_position(names, 'CustomerID')] AS customer_id,
    fields[list_position(names, 'Country')] AS country
FROM export_lines
WHERE is_data AND is_well_formed
