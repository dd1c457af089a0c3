-- Every line of every export, with its fields and those of its header. A byte is one character.
WITH texts AS (
    SELECT file_name,
        array_to_string(
            list_transform(
                regexp_extract_all(hex(payload), '..'), lambda byte: chr(('0x' || byte)::INT)
            ),
            ''
        ) AS content
    FROM invoice_files
),
lines AS (
    SELECT file_name, unnest(parts) AS text, generate_subscripts(parts, 1)::BIGINT AS line_no
    FROM (SELECT file_name, regexp_split_to_array(content, '\r?\n') AS parts FROM texts)
),
split AS (
    SELECT *,
        CASE WHEN regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
            regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        ) END AS fields
    FROM lines
)
SELECT line.*, header.fields AS names,
    list_has_all(
        header.fields, ['InvoiceNo', 'StockCode', 'Quantity', 'InvoiceDate', 'UnitPrice']
    ) IS TRUE AS has_header,
    (has_header AND len(line.fields) = len(header.fields)) IS TRUE AS is_well_formed,
    line.line_no > 1 AND line.text <> '' AS is_data
FROM split AS line
JOIN split AS header ON header.file_name = line.file_name AND header.line_no = 1
