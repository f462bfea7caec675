-- uses: accepted_exports, readable_records
-- The ledgers after the import. Rows keep their old place unless their ledger was merged.
SELECT DISTINCT ledger_name, txn_date, amount, description,
       if(ledger_name IN (SELECT ledger_name FROM accepted_exports WHERE outcome = 'merged'), NULL, row_no) AS place
FROM (
    SELECT ledger_name, row_no, txn_date, amount, description FROM ledger_rows
    UNION ALL
    SELECT ledger_name, line_no, txn_date, amount, description FROM readable_records WHERE is_importable
)
