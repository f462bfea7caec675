WITH limits AS (
    SELECT ledger_name, list_sort(list(-amount::DECIMAL(28, 2))) AS sizes,
           sizes[(len(sizes) + 1) // 4 + 1] AS q1, sizes[(3 * len(sizes) - 1) // 4 + 1] AS q3
    FROM ledger_rows WHERE amount < 0 GROUP BY ledger_name
)
SELECT ledger_name, row_no, txn_date, t.amount::DOUBLE AS amount, description,
       (q3 + 10 * (q3 - q1))::DOUBLE AS size_limit
FROM ledger_rows t JOIN limits USING (ledger_name)
WHERE -t.amount > q3 + 10 * (q3 - q1)
