-- uses: statement_keys
SELECT a.file_id AS file_a, b.file_id AS file_b, count(*) AS shared
FROM statement_keys a JOIN statement_keys b USING (match_key)
GROUP BY ALL
