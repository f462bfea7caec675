-- uses: stream_overlap_scores
SELECT * EXCLUDE (is_best), printf('%.2f', overlap_pct) AS pct_text FROM stream_overlap_scores
