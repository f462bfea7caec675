-- uses: parsed_balance_rows
SELECT file_id, row_no, balance_date, amount::DECIMAL(28, 2) AS amount, account_name
FROM parsed_balance_rows
WHERE NOT bad_date AND NOT bad_amount
