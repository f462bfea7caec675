SELECT ledger_name, txn_date, amount::DOUBLE AS amount, nullif(description, '') AS description
FROM ledger_rows
