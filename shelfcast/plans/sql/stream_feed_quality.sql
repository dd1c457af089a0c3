-- uses: labelled_lines
-- raw_lines: feed_lines
SELECT date_trunc('hour', sent_at) AS hour_start,
    count(*) AS raw_lines,
    count(*) FILTER (reason IS NULL) AS clean_lines,
    avg((reason IS NOT NULL)::INT) AS removed_rate,
    count(*) FILTER (reason IS NULL AND sent_at::DATE > sale_date) AS late_lines,
    (max(sent_at::DATE - sale_date) FILTER (reason IS NULL))::INT AS max_delay_days
FROM labelled_lines
GROUP BY hour_start
