-- uses: scan_manifest, valid_balance_rows
WITH dated AS (
    SELECT * FROM scan_manifest JOIN valid_balance_rows USING (file_id) WHERE balance_date IS NOT NULL
), standing AS (
    SELECT month_end, amount, account_name
    FROM (SELECT DISTINCT last_day(balance_date) AS month_end FROM dated)
    JOIN dated ON balance_date <= month_end
    QUALIFY row_number() OVER (PARTITION BY month_end, line_no ORDER BY balance_date DESC, row_no DESC) = 1
)
SELECT month_end, account_type, count(*) AS entry_count, coalesce(sum(amount), 0)::DOUBLE AS amount
FROM standing LEFT JOIN account_categories USING (account_name)
GROUP BY ALL
