-- uses: route_statements, statement_keys, normalized_ledger_rows
SELECT ledger_name, txn_date, whole_amount, norm_text, count(*) AS file_count
FROM statement_keys
JOIN route_statements USING (file_id)
JOIN (SELECT ledger_name, min(txn_date) AS opens, max(txn_date) AS closes FROM ledger_rows GROUP BY ALL)
USING (ledger_name)
ANTI JOIN normalized_ledger_rows USING (ledger_name, match_key)
WHERE txn_date BETWEEN opens AND closes
GROUP BY ALL
