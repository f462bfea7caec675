-- uses: latest_balance, valid_balance_rows
SELECT *
FROM latest_balance
JOIN (SELECT file_id, count(*) AS row_count FROM valid_balance_rows GROUP BY file_id) USING (file_id)
