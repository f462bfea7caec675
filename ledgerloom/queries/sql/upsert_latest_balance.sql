-- uses: latest_balance, parsed_balance_rows
WITH earlier AS (
    SELECT file_id, row_no FROM parsed_balance_rows
    WHERE arrived_at < TIMESTAMP '2024-12-01' AND NOT bad_date AND NOT bad_amount
)
SELECT latest_balance.*,
       CASE WHEN earlier.row_no IS NOT NULL THEN 'kept'
            WHEN file_id IN (SELECT file_id FROM earlier) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM latest_balance LEFT JOIN earlier USING (file_id, row_no)
