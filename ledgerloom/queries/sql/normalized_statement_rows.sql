-- uses: usable_statements, normalized_descriptions
SELECT *, try_cast(trunc(amount) AS BIGINT) AS whole_amount,
       concat(txn_date, '/', whole_amount, '/' || norm_text) AS match_key
FROM statement_rows JOIN usable_statements USING (file_id) LEFT JOIN normalized_descriptions USING (description)
