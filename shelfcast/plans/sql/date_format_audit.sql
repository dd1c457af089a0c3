-- uses: labelled_lines
SELECT coalesce(layout, if(bare_invoice_date <> '', 'unreadable', 'missing')) AS layout,
    count(*) AS n_lines,
    count(*) FILTER (
        layout LIKE 'd%' AND day(invoice_ts) <= 12 AND day(invoice_ts) <> month(invoice_ts)
    ) AS ambiguous_lines,
    min(invoice_ts) AS first_ts,
    max(invoice_ts) AS last_ts
FROM labelled_lines
GROUP BY 1
