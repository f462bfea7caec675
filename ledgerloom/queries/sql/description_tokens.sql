-- uses: export_records
-- The words of every description. DuckDB's lower() lacks Unicode's two special cases: the
-- dotted capital I, and sigma at the end of a word.
WITH lowered AS (
    SELECT description,
           lower(replace(
               regexp_replace(description, '([\p{Lu}\p{Ll}\p{Lt}]\pM*)Σ([\pM''.:]*($|[^\p{Lu}\p{Ll}\p{Lt}\pM''.:]))',
                              '\1ς\2', 'g'),
               'İ', 'i' || chr(775))) AS text
    FROM (SELECT description FROM statement_rows UNION SELECT description FROM ledger_rows
          UNION SELECT description FROM export_records)
    WHERE description IS NOT NULL
)
SELECT description, regexp_extract_all(text, '[\pL\pN_]+') AS tokens,
       [t FOR t IN tokens IF NOT list_contains(stops, t)] AS kept
FROM lowered, (SELECT coalesce(list(word), []) AS stops FROM stop_words)
