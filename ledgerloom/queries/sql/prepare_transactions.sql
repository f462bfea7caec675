-- uses: normalized_statement_rows
SELECT file_id, row_no, txn_date, whole_amount, norm_text FROM normalized_statement_rows
