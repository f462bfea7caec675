-- uses: all_pairs_overlap, usable_statements
WITH RECURSIVE links AS (
    SELECT file_a, file_b FROM all_pairs_overlap UNION SELECT file_b, file_a FROM all_pairs_overlap
), reached AS (
    SELECT file_id, file_id AS other_id FROM usable_statements
    UNION
    SELECT file_id, file_b FROM reached JOIN links ON file_a = other_id
)
SELECT file_id, min(other_id) AS family_id, count(*) AS family_size FROM reached GROUP BY file_id
