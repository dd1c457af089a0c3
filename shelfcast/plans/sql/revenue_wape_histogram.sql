-- uses: revenue_at_risk
SELECT run_id, bin_no::INT AS bin_no, (bin_no - 1) / 10 AS bin_low, bin_no / 10 AS bin_high,
    count(*) FILTER (
        (rev_wape >= (bin_no - 1) / 10 OR bin_no = 1) AND (rev_wape < bin_no / 10 OR bin_no = 20)
    ) AS n_skus
FROM (SELECT *, unnest(range(1, 21)) AS bin_no FROM revenue_at_risk)
GROUP BY run_id, bin_no
