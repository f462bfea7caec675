-- uses: readable_records, normalized_descriptions, normalized_ledger_rows
SELECT ledger_name, file_id, line_no, txn_date, r.amount::DOUBLE AS amount, description
FROM readable_records r LEFT JOIN normalized_descriptions n USING (description)
WHERE is_importable AND NOT EXISTS (
    FROM normalized_ledger_rows s
    WHERE s.ledger_name = r.ledger_name AND s.txn_date IS NOT DISTINCT FROM r.txn_date
      AND s.whole_amount IS NOT DISTINCT FROM trunc(r.amount) AND s.norm_text IS NOT DISTINCT FROM n.norm_text
)
QUALIFY row_number() OVER (
    PARTITION BY ledger_name, txn_date, trunc(r.amount), norm_text ORDER BY received_at, file_id, line_no
) = 1
