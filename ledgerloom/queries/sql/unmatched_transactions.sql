-- uses: normalized_statement_rows, search_pairs, statement_keys
SELECT search_id, row_no, txn_date, whole_amount, description
FROM overlap_searches JOIN normalized_statement_rows ON file_path = probe_path
ANTI JOIN (SELECT search_id, match_key FROM search_pairs JOIN statement_keys USING (file_id) WHERE file_id <> probe_id)
USING (search_id, match_key)
