-- uses: parsed_balance_rows
SELECT file_id, row_no, date_text, amount_text,
       CASE WHEN NOT bad_amount THEN 'date' WHEN NOT bad_date THEN 'amount' ELSE 'both' END AS problem
FROM parsed_balance_rows
WHERE bad_date OR bad_amount
