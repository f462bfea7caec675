-- uses: search_pairs, statement_keys
WITH RECURSIVE series AS (
    SELECT file_id, concat(whole_amount, '/' || norm_text) AS kind,
           list_sort(list(coalesce(txn_date - DATE '1970-01-01', -100000000))) AS days
    FROM statement_keys GROUP BY ALL
), walk AS (
    SELECT search_id, s.file_id, p.days AS mine, c.days AS theirs
    FROM series p JOIN series c USING (kind) JOIN search_pairs s ON s.probe_id = p.file_id AND s.file_id = c.file_id
    UNION ALL
    SELECT search_id, file_id, if(mine[1] > theirs[1] + 3, mine, mine[2:]),
           if(theirs[1] > mine[1] + 3, theirs, theirs[2:])
    FROM walk WHERE len(mine) > 0 AND len(theirs) > 0
)
SELECT search_id, file_id, probe_keys, candidate_keys,
       count(*) FILTER (abs(mine[1] - theirs[1]) <= 3) AS matched_keys,
       matched_keys / greatest(probe_keys + candidate_keys - matched_keys, 1) * 100 AS overlap_pct
FROM search_pairs LEFT JOIN walk USING (search_id, file_id)
GROUP BY search_id, file_id, probe_keys, candidate_keys
