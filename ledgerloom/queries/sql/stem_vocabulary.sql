-- uses: description_tokens, token_stems
SELECT token, stem, count(*) AS occurrences
FROM (SELECT unnest(kept) AS token FROM statement_rows JOIN description_tokens USING (description))
JOIN token_stems USING (token)
GROUP BY ALL
