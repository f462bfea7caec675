-- uses: type_totals
SELECT account_type, entry_count, amount::DOUBLE AS amount FROM type_totals
