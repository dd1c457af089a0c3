-- uses: export_lines
SELECT file_name, arrived_at,
    first_value(file_name) OVER arrivals AS first_file_name,
    first_value(arrived_at) OVER arrivals AS first_arrived_at,
    count(*) OVER (PARTITION BY payload) AS times_sent
FROM invoice_files
WHERE file_name IN (SELECT file_name FROM export_lines WHERE is_data)
WINDOW arrivals AS (PARTITION BY payload ORDER BY arrived_at, file_name)
QUALIFY row_number() OVER arrivals > 1
