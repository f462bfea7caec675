-- uses: normalized_ledger_rows
SELECT ledger_name, min(row_no) AS first_row_no, txn_date, whole_amount, norm_text,
       count(DISTINCT (amount, description)) AS variant_count, count(*) AS row_count
FROM normalized_ledger_rows
GROUP BY ALL
HAVING variant_count > 1
