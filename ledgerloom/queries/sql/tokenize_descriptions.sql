-- uses: description_tokens
SELECT file_id, row_no, array_to_string(tokens, ' ') AS all_tokens, array_to_string(kept, ' ') AS kept_tokens,
       len(tokens) - len(kept) AS stop_count
FROM statement_rows LEFT JOIN description_tokens USING (description)
