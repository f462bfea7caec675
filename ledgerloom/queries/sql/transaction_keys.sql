-- uses: statement_keys
SELECT * EXCLUDE (match_key) FROM statement_keys
