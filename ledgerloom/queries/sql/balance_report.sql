-- uses: report_entries
SELECT line_no, account_name, amount::DOUBLE AS amount, balance_date, total::DOUBLE AS total, account_type
FROM report_entries LEFT JOIN account_categories USING (account_name)
