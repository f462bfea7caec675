SELECT row_no, txn_date, t.amount::DOUBLE AS amount, description,
       concat(txn_date, ',', t.amount, ',',
              if(regexp_matches(description, '[,"\r\n]'), '"' || replace(description, '"', '""') || '"', description)
       ) AS csv_text
FROM ledger_rows t
WHERE ledger_name = 'ostrevan-operating'
