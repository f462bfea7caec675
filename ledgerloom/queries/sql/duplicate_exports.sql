-- uses: readable_records
SELECT file_id, ledger_name, first(file_id) OVER same AS original_id,
       first(ledger_name) OVER same AS original_ledger,
       len(content) AS transaction_count
FROM (
    SELECT file_id, ledger_name,
           list_sort(list(DISTINCT json_array(txn_date, amount::VARCHAR, description))) AS content
    FROM readable_records GROUP BY ALL
) JOIN (SELECT file_id, received_at FROM export_files) USING (file_id)
WINDOW same AS (PARTITION BY content ORDER BY received_at, file_id)
QUALIFY file_id <> original_id
