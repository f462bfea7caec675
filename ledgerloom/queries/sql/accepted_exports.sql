-- uses: validate_exports
SELECT file_id, ledger_name, row_number() OVER (PARTITION BY ledger_name ORDER BY received_at, file_id) AS turn,
       if(turn = 1 AND ledger_name NOT IN (SELECT ledger_name FROM ledger_rows), 'created', 'merged') AS outcome
FROM export_files JOIN validate_exports USING (file_id)
WHERE verdict = 'ok'
