-- uses: export_records
SELECT ledger_name, txn_date, t.amount::DOUBLE AS amount, description, bool_and(is_record) AS is_new
FROM (
    SELECT ledger_name, txn_date, amount, description, false AS is_record FROM ledger_rows
    UNION ALL
    SELECT ledger_name, txn_date, amount, description, true FROM export_records
    WHERE layout_problem IS NULL AND problem IS NULL AND len(other_names) = 0
) t
GROUP BY ledger_name, txn_date, t.amount, description
