-- uses: daily_movements, file_ledgers
SELECT file_id, balance_date, previous_date, m.movement::DOUBLE AS movement, count(t.row_no) AS txn_count,
       coalesce(sum(t.amount), 0)::DOUBLE AS txn_sum,
       (m.movement - coalesce(sum(t.amount), 0))::DOUBLE AS unexplained
FROM daily_movements m
JOIN file_ledgers f USING (file_id)
LEFT JOIN ledger_rows t
       ON t.ledger_name = f.ledger_name AND txn_date > previous_date AND txn_date <= balance_date
WHERE previous_date IS NOT NULL AND f.ledger_name IN (SELECT ledger_name FROM ledger_rows)
GROUP BY file_id, balance_date, previous_date, m.movement
