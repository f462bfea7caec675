-- uses: usable_statements, statement_keys
SELECT folder, file_id, first_row_no AS row_no, txn_date, whole_amount, norm_text,
       count(*) OVER (PARTITION BY folder, match_key) AS file_count
FROM statement_keys JOIN usable_statements USING (file_id)
QUALIFY file_id = min(file_id) OVER (PARTITION BY folder, match_key)
