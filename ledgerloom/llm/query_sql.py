"""DuckDB SQL reference implementations for a subset of `queries`. Input ids must be unique."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

NEAR_DUPLICATE_COMPONENTS = rf"""
WITH RECURSIVE
words AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS w FROM documents),
placed AS (SELECT doc_id, len(w) AS n, unnest(w) AS word, unnest(range(len(w))) AS i FROM words),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER o, lead(word, 2) OVER o) AS shingle
    FROM placed WINDOW o AS (PARTITION BY doc_id ORDER BY i) QUALIFY i + 3 <= n OR i = 0),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 90 * (x.n + y.n - shared.n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

BENCHMARK_CONTAMINATION = rf"""
WITH
docs AS MATERIALIZED (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM documents),
items AS (
    SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w,
        least(len(w), 10) AS width
    FROM benchmark),
item_windows AS MATERIALIZED (
    SELECT item_id, width,
        unnest([array_to_string(w[i + 1:i + width], ' ') FOR i IN range(len(w) - width + 1)]) AS run
    FROM items WHERE width > 0),
doc_windows AS (
    SELECT doc_id, unnest(range(len(w) - width + 1)) AS place,
        unnest([array_to_string(w[i + 1:i + width], ' ') FOR i IN range(len(w) - width + 1)]) AS run
    FROM docs, (SELECT DISTINCT width FROM item_windows)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS word
    FROM doc_windows JOIN item_windows USING (run))
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(w) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

NEAREST_VECTORS = """
WITH
vectors AS MATERIALIZED (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS v FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.v, c.v)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 10
"""

REPEATED_PASSAGES = r"""
WITH
docs AS MATERIALIZED (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w FROM documents),
placed AS MATERIALIZED (
    SELECT doc_id, len(w) AS n, unnest(w) AS word, unnest(range(len(w))) AS i FROM docs),
windows AS (
    SELECT doc_id, i, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS run
    FROM placed QUALIFY i + 35 <= n),
removed AS (
    SELECT doc_id, unnest(range(i, i + 35)) AS i
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY run) > 1)),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY i) AS words
    FROM placed ANTI JOIN removed USING (doc_id, i) GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n, 0) AS n_removed,
    sha256(coalesce(words, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS newest
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(strlen(payload) >= 1000 AND page_id < newest, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', newest, NULL) AS refers_to
FROM payloads
"""
