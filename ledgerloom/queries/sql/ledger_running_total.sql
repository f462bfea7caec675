SELECT ledger_name, row_no, txn_date, t.amount::DOUBLE AS amount,
       CASE WHEN t.amount IS NOT NULL
            THEN sum(t.amount) OVER (PARTITION BY ledger_name ORDER BY txn_date NULLS FIRST, row_no)
       END::DOUBLE AS total
FROM ledger_rows t
