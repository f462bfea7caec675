-- uses: newest_balance_rows
SELECT * REPLACE (amount::DOUBLE AS amount) FROM newest_balance_rows
