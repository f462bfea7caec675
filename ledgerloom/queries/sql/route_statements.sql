-- uses: statement_keys, statement_sizes, normalized_ledger_rows
WITH best AS (
    SELECT file_id, ledger_name, count(*) AS shared_keys
    FROM statement_keys JOIN (SELECT DISTINCT ledger_name, match_key FROM normalized_ledger_rows) USING (match_key)
    GROUP BY file_id, ledger_name
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY shared_keys DESC, ledger_name) = 1
)
SELECT s.file_id, key_count, ledger_name, shared_keys
FROM statement_sizes s LEFT JOIN best ON best.file_id = s.file_id AND 2 * shared_keys >= key_count
