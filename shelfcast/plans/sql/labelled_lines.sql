-- Every raw line with the first date layout that fits it, and the reason for dropping it, if any.
-- uses: raw_lines
WITH stripped AS (
    SELECT *,
        regexp_replace(
            COLUMNS(['invoice_no', 'sku', 'description', 'country', 'invoice_date']),
            '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'
        ) AS "bare_\0"
    FROM raw_lines
),
layouts(priority, layout, pattern, iso_order) AS (
    VALUES
        (1, 'd/M/yyyy', '(\d\d?)/(\d\d?)/(\d{4})( \d\d?:\d\d(?::\d\d)?)?', '\3-\2-\1\4'),
        (2, 'd/M/yy', '(\d\d?)/(\d\d?)/(\d\d)( \d\d?:\d\d(?::\d\d)?)?', '20\3-\2-\1\4'),
        (3, 'd-M-yyyy', '(\d\d?)-(\d\d?)-(\d{4})( \d\d?:\d\d(?::\d\d)?)?', '\3-\2-\1\4'),
        (4, 'M/d/yyyy', '(\d\d?)/(\d\d?)/(\d{4})( \d\d?:\d\d(?::\d\d)?)?', '\3-\1-\2\4'),
        (5, 'M/d/yy', '(\d\d?)/(\d\d?)/(\d\d)( \d\d?:\d\d(?::\d\d)?)?', '20\3-\1-\2\4'),
        (6, 'yyyy-MM-dd', '(\d{4})-(\d\d)-(\d\d)( \d\d:\d\d(?::\d\d)?)?', '\1-\2-\3\4')
),
readings AS (
    SELECT date_text, priority, layout,
        try_strptime(
            regexp_replace(date_text, pattern, iso_order),
            ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']
        ) AS invoice_ts
    FROM (SELECT DISTINCT bare_invoice_date AS date_text FROM stripped)
    JOIN layouts ON regexp_full_match(date_text, pattern)
),
dates AS (
    SELECT date_text, min_by(layout, priority) AS layout, min_by(invoice_ts, priority) AS invoice_ts
    FROM readings
    WHERE year(invoice_ts) > 0
    GROUP BY date_text
)
SELECT *,
    invoice_ts::DATE AS sale_date,
    CASE
        WHEN coalesce(bare_sku, '') = '' THEN 'missing_sku'
        WHEN invoice_ts IS NULL THEN 'bad_date'
        WHEN bare_invoice_no LIKE 'C%' THEN 'cancellation'
        WHEN (isfinite(quantity) AND quantity > 0) IS NOT TRUE THEN 'bad_quantity'
        WHEN (isfinite(unit_price) AND unit_price > 0) IS NOT TRUE THEN 'bad_price'
    END AS reason
FROM stripped LEFT JOIN dates ON date_text = bare_invoice_date
