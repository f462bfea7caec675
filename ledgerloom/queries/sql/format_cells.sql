-- uses: report_entries, type_totals
WITH cells AS (
    SELECT 'report' AS block, line_no AS sort_no, account_name, amount, balance_date, total, account_type
    FROM report_entries LEFT JOIN account_categories USING (account_name)
    UNION ALL BY NAME
    SELECT 'subtotals' AS block, sort_no, amount, account_type FROM type_totals
), rendered AS (
    SELECT *,
           [if(x < 0, '$-', '$') || format('{:,}', trunc(abs(x))::HUGEINT) || right(x::VARCHAR, 3)
            FOR x IN [amount, total]] AS money
    FROM cells
)
SELECT block, sort_no, coalesce(account_name, '') AS account_name, coalesce(money[1], '') AS amount_text,
       coalesce(balance_date::VARCHAR, '') AS date_text, coalesce(money[2], '') AS total_text,
       coalesce(account_type, '') AS account_type
FROM rendered
