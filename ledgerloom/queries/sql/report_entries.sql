-- uses: scan_manifest, newest_balance_rows
SELECT line_no, account_name, amount, balance_date,
       CASE WHEN amount IS NOT NULL THEN sum(amount) OVER (ORDER BY line_no) END AS total
FROM scan_manifest JOIN newest_balance_rows USING (file_id)
