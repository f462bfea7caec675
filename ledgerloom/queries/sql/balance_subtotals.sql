-- uses: type_totals
SELECT account_type, amount::DOUBLE AS amount, sort_no FROM type_totals
