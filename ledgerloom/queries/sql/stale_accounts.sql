-- uses: scan_manifest, latest_balance
SELECT line_no, file_id,
       CASE WHEN row_no IS NULL THEN 'no_rows' WHEN balance_date IS NULL THEN 'no_date' ELSE 'stale' END AS problem,
       balance_date, amount, DATE '2024-12-31' - balance_date AS age_days
FROM scan_manifest LEFT JOIN latest_balance USING (file_id)
WHERE file_id IS NOT NULL AND coalesce(age_days > 90, true)
