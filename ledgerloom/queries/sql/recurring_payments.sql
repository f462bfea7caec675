-- uses: normalized_ledger_rows
SELECT ledger_name, norm_text, whole_amount, min(txn_date) AS first_date, max(txn_date) AS last_date,
       count(DISTINCT month_no) AS month_count, count(*) AS txn_count
FROM (
    SELECT *, year(txn_date) * 12 + month(txn_date) AS month_no,
           dense_rank() OVER (PARTITION BY ledger_name, norm_text, whole_amount ORDER BY month_no) AS seen
    FROM normalized_ledger_rows
    WHERE amount < 0 AND norm_text <> '' AND txn_date IS NOT NULL
)
GROUP BY ledger_name, norm_text, whole_amount, month_no - seen
HAVING month_count >= 3
