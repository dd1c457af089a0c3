-- The feature table with each row's distance from the last day and its split.
-- uses: build_features
SELECT *, max(sale_date) OVER () - sale_date AS days_back,
    CASE WHEN days_back < 30 THEN 'test' WHEN days_back < 60 THEN 'val' ELSE 'train' END AS split
FROM build_features
