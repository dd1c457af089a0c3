-- uses: build_features
-- raw_lines: lines_with_feed
SELECT * FROM build_features
