-- uses: shared_key_counts, statement_sizes
SELECT file_a AS file_id, file_b AS container_id, a.key_count, b.key_count AS container_keys
FROM shared_key_counts JOIN statement_sizes a ON a.file_id = file_a JOIN statement_sizes b ON b.file_id = file_b
WHERE shared = a.key_count
QUALIFY row_number() OVER (PARTITION BY file_a ORDER BY b.key_count DESC, b.file_path) = 1 AND file_a <> file_b
