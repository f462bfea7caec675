-- uses: accepted_exports, readable_records, validate_exports
WITH first_seen AS (
    SELECT ledger_name, min(turn) AS first_turn
    FROM (
        SELECT ledger_name, txn_date, amount, description, 0 AS turn FROM ledger_rows
        UNION ALL
        SELECT ledger_name, txn_date, amount, description, turn
        FROM readable_records JOIN accepted_exports USING (file_id, ledger_name)
    )
    GROUP BY ledger_name, txn_date, amount, description
), counted AS (
    SELECT file_id, outcome, count(*) FILTER (first_turn = turn) AS new_rows,
           count(*) FILTER (first_turn <= turn) AS distinct_rows
    FROM accepted_exports LEFT JOIN first_seen USING (ledger_name)
    GROUP BY ALL
)
SELECT file_id, ledger_name, coalesce(outcome, 'rejected') AS outcome, record_count, new_rows,
       if(outcome = 'created', record_count, distinct_rows) AS ledger_size
FROM export_files JOIN validate_exports USING (file_id) LEFT JOIN counted USING (file_id)
