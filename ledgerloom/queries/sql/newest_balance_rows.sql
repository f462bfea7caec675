-- uses: valid_balance_rows
SELECT *
FROM valid_balance_rows
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY balance_date DESC NULLS LAST, row_no DESC) = 1
