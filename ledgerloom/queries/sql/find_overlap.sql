-- uses: scan_glob, usable_statements, stream_overlap_scores
WITH outcomes AS (
    SELECT search_id, count(file_id) AS candidate_count,
           CASE WHEN probe_path NOT IN (SELECT file_path FROM usable_statements) THEN 'bad_probe'
                WHEN count(file_id) = 0 THEN 'no_files'
                WHEN count(folder) < count(file_id) THEN 'bad_candidate' ELSE 'ok' END AS outcome
    FROM overlap_searches JOIN scan_glob USING (search_id) LEFT JOIN usable_statements USING (file_id)
    GROUP BY search_id, probe_path
)
SELECT o.search_id, outcome, candidate_count, file_path AS best_path, overlap_pct
FROM outcomes o
LEFT JOIN stream_overlap_scores s ON s.search_id = o.search_id AND is_best AND outcome = 'ok'
LEFT JOIN usable_statements USING (file_id)
