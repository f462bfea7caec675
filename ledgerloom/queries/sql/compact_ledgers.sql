SELECT ledger_name, min(row_no) AS first_row_no,
       row_number() OVER (
           PARTITION BY ledger_name
           ORDER BY txn_date DESC NULLS FIRST, md5(concat_ws('|', t.amount, description)),
                    t.amount NULLS FIRST, description NULLS FIRST
       ) AS sort_no,
       txn_date, t.amount::DOUBLE AS amount, description, count(*) AS copies
FROM ledger_rows t
GROUP BY ledger_name, txn_date, t.amount, description
