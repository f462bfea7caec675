-- uses: scan_manifest, valid_balance_rows
SELECT line_no, file_id, row_no, balance_date, amount::DOUBLE AS amount, account_name
FROM scan_manifest JOIN valid_balance_rows USING (file_id)
