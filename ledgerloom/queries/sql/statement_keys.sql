-- uses: normalized_statement_rows
SELECT file_id, min(row_no) AS first_row_no, txn_date, whole_amount, norm_text, count(*) AS row_count, match_key
FROM normalized_statement_rows
GROUP BY ALL
