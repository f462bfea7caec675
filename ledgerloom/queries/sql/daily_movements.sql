-- uses: valid_balance_rows
SELECT *, lag(balance_date) OVER days AS previous_date, amount - lag(amount) OVER days AS movement
FROM (
    SELECT file_id, balance_date, arg_max(amount, row_no) AS amount
    FROM valid_balance_rows
    WHERE balance_date IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
)
WINDOW days AS (PARTITION BY file_id ORDER BY balance_date)
