-- uses: valid_balance_rows, newest_balance_rows
SELECT file_id, r.balance_date, count(*) AS row_count, min(r.amount)::DOUBLE AS low_amount,
       max(r.amount)::DOUBLE AS high_amount, arg_max(r.amount, r.row_no)::DOUBLE AS last_amount,
       bool_or(r.balance_date = newest.balance_date) AS is_latest
FROM valid_balance_rows r JOIN newest_balance_rows newest USING (file_id)
WHERE r.balance_date IS NOT NULL AND r.amount IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT r.amount) > 1
