-- uses: readable_records
SELECT file_id, line_no, ledger_name, txn_date, amount::DOUBLE AS amount, description FROM readable_records
