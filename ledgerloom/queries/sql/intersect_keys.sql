-- uses: search_pairs, statement_keys
SELECT search_id, s.file_id, p.first_row_no AS probe_row_no, c.first_row_no AS candidate_row_no,
       p.txn_date, p.whole_amount, p.norm_text
FROM statement_keys p JOIN statement_keys c USING (match_key)
JOIN search_pairs s ON s.probe_id = p.file_id AND s.file_id = c.file_id
