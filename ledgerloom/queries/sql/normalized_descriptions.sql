-- uses: description_tokens, token_stems
WITH stemmed AS (
    SELECT digest, list(stem ORDER BY place) AS stems
    FROM (SELECT md5(description) AS digest, unnest(kept) AS token, generate_subscripts(kept, 1) AS place
          FROM description_tokens)
    JOIN token_stems USING (token)
    GROUP BY digest
)
SELECT description, coalesce(array_to_string(stems, ' '), '') AS norm_text,
       array_to_string([s FOR s IN stems IF NOT regexp_matches(s, '[0-9]')], ' ') AS payee
FROM description_tokens LEFT JOIN stemmed ON digest = md5(description)
