-- uses: newest_balance_rows, file_ledgers, imported_ledger_rows
SELECT file_id, balance_date, b.amount::DOUBLE AS amount, count(txn_date) AS txn_count,
       (b.amount + coalesce(sum(t.amount), 0))::DOUBLE AS current_amount
FROM newest_balance_rows b
JOIN file_ledgers f USING (file_id)
LEFT JOIN imported_ledger_rows t ON t.ledger_name = f.ledger_name AND txn_date > balance_date
WHERE balance_date IS NOT NULL AND b.amount IS NOT NULL
GROUP BY file_id, balance_date, b.amount
