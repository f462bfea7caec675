-- uses: scan_glob, statement_sizes
-- Each usable probe with each of its usable candidates.
SELECT search_id, c.file_id, c.file_path, p.file_id AS probe_id,
       p.key_count AS probe_keys, c.key_count AS candidate_keys,
       if(p.opens <= c.closes AND c.opens <= p.closes, greatest(p.opens, c.opens), NULL) AS first_date,
       if(first_date IS NULL, NULL, least(p.closes, c.closes)) AS last_date
FROM overlap_searches
JOIN scan_glob USING (search_id)
JOIN statement_sizes c USING (file_id)
JOIN statement_sizes p ON p.file_path = probe_path
