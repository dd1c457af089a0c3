-- Each stored row of five finite scores once, with their blend.
SELECT DISTINCT *,
    greatest(exp((hi_a + hi_b) / 2) - 1, 0) AS hi,
    least(greatest(lo, 0), 5) AS lo_clipped,
    prob_hi * hi + (1 - prob_hi) * lo_clipped AS demand,
    split = 'val' AND isfinite(sales) AS validates
FROM stage_scores
WHERE isfinite(prob_nz) AND isfinite(prob_hi) AND isfinite(hi_a) AND isfinite(hi_b) AND isfinite(lo)
