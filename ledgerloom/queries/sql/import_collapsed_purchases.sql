-- uses: readable_records
SELECT ledger_name, txn_date, t.amount::DOUBLE AS amount, description, max(times) AS copies,
       (t.amount::DECIMAL(28, 2) * (max(times) - 1))::DOUBLE AS lost_amount
FROM (SELECT ledger_name, file_id, txn_date, amount, description, count(*) AS times
      FROM readable_records WHERE is_importable GROUP BY ALL) t
GROUP BY ledger_name, txn_date, t.amount, description
HAVING max(times) > 1
