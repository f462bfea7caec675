-- uses: normalized_descriptions
SELECT *, trunc(amount)::BIGINT AS whole_amount,
       concat(txn_date, '/', whole_amount, '/' || norm_text) AS match_key
FROM ledger_rows LEFT JOIN normalized_descriptions USING (description)
