-- uses: search_pairs, shared_key_counts
SELECT search_id, file_id, coalesce(shared, 0) AS shared_keys,
       probe_keys + candidate_keys - shared_keys AS union_keys,
       shared_keys / greatest(union_keys, 1) * 100 AS overlap_pct,
       row_number() OVER (PARTITION BY search_id ORDER BY overlap_pct DESC, file_path) = 1 AS is_best
FROM search_pairs LEFT JOIN shared_key_counts ON file_a = probe_id AND file_b = file_id
