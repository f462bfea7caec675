-- uses: search_pairs, statement_keys
WITH held AS (
    SELECT search_id, s.file_id, match_key, count(*) AS sides
    FROM (SELECT *, unnest([probe_id, file_id]) AS side_id FROM search_pairs) s
    JOIN statement_keys k ON k.file_id = side_id AND txn_date BETWEEN first_date AND last_date
    GROUP BY ALL
)
SELECT search_id, file_id, first_date, last_date, count(*) FILTER (sides = 2) AS shared_keys,
       count(sides) AS union_keys, shared_keys / greatest(union_keys, 1) * 100 AS overlap_pct
FROM search_pairs LEFT JOIN held USING (search_id, file_id)
GROUP BY search_id, file_id, first_date, last_date
