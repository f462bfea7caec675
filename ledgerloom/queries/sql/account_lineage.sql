-- uses: valid_balance_rows, newest_balance_rows
WITH RECURSIVE named AS (
    SELECT DISTINCT file_id, account_name FROM valid_balance_rows WHERE account_name <> ''
), reached AS (
    SELECT file_id, file_id AS other_id FROM newest_balance_rows
    UNION
    SELECT reached.file_id, b.file_id
    FROM reached JOIN named a ON a.file_id = other_id JOIN named b USING (account_name)
)
SELECT file_id, lineage_id, count(*) OVER (PARTITION BY lineage_id) AS file_count,
       row_number() OVER (PARTITION BY lineage_id ORDER BY balance_date DESC NULLS LAST, file_id) = 1 AS is_current
FROM (SELECT file_id, min(other_id) AS lineage_id FROM reached GROUP BY file_id)
JOIN newest_balance_rows USING (file_id)
