-- uses: normalized_ledger_rows
SELECT ledger_name, row_number() OVER (PARTITION BY ledger_name ORDER BY sum(amount), payee) AS sort_no,
       payee, sum(-amount)::DOUBLE AS spent, count(*) AS txn_count
FROM normalized_ledger_rows
WHERE amount < 0 AND payee <> ''
GROUP BY ledger_name, payee
QUALIFY sort_no <= 10
