-- Each line of the feed once.
SELECT DISTINCT * FROM invoice_feed
