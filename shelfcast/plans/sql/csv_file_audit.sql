-- uses: export_lines, sale_lines
-- raw_lines: read_csv_records
SELECT file_name,
    CASE
        WHEN any_value(n_bytes) = 0 THEN 'empty'
        WHEN bool_or(has_header) THEN 'ok'
        ELSE 'bad_header'
    END AS status,
    count(*) FILTER (is_data) AS data_lines,
    count(*) FILTER (is_data AND NOT is_well_formed) AS malformed_lines,
    data_lines - malformed_lines - count(sku) AS dropped_lines,
    count(sku) AS clean_lines,
    min(sale_date) AS first_date,
    max(sale_date) AS last_date
FROM (SELECT file_name, octet_length(payload) AS n_bytes FROM invoice_files)
LEFT JOIN export_lines USING (file_name)
LEFT JOIN sale_lines USING (file_name, line_no)
GROUP BY file_name
