-- The exported lines, which have no line_id, and the feed's.
-- uses: feed_lines
SELECT * FROM invoice_lines UNION ALL BY NAME SELECT * FROM feed_lines
