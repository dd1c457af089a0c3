-- uses: export_lines, labelled_lines
-- raw_lines: read_csv_records
SELECT file_name, line_no,
    CASE
        WHEN NOT has_header THEN 'bad_header'
        WHEN NOT is_well_formed THEN 'malformed'
        ELSE labelled_lines.reason
    END AS reason,
    text
FROM export_lines LEFT JOIN labelled_lines USING (file_name, line_no)
WHERE is_data AND (NOT is_well_formed OR labelled_lines.reason IS NOT NULL)
