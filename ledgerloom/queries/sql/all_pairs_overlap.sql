-- uses: shared_key_counts, statement_sizes
SELECT file_a, file_b, shared AS shared_keys, a.key_count + b.key_count - shared AS union_keys,
       shared / union_keys * 100 AS overlap_pct
FROM shared_key_counts JOIN statement_sizes a ON a.file_id = file_a JOIN statement_sizes b ON b.file_id = file_b
WHERE file_a < file_b AND overlap_pct >= 50
