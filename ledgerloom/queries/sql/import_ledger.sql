-- uses: imported_ledger_rows
SELECT ledger_name,
       row_number() OVER (
           PARTITION BY ledger_name
           ORDER BY place, txn_date DESC NULLS FIRST, md5(concat_ws('|', t.amount, description)),
                    t.amount NULLS FIRST, description NULLS FIRST
       ) AS sort_no,
       txn_date, t.amount::DOUBLE AS amount, description
FROM imported_ledger_rows t
