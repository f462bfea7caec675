-- uses: usable_statements, statement_keys
SELECT file_id, file_path, count(match_key) AS key_count, min(txn_date) AS opens, max(txn_date) AS closes
FROM usable_statements LEFT JOIN statement_keys USING (file_id)
GROUP BY ALL
