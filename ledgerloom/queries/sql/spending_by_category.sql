-- uses: union_keys, normalized_statement_rows
-- floating-point sums: spent
WITH categories AS (
    SELECT folder, payee, spend_category AS category
    FROM normalized_statement_rows
    WHERE payee <> '' AND spend_category IS NOT NULL
    GROUP BY folder, payee, spend_category
    QUALIFY row_number() OVER (PARTITION BY folder, payee ORDER BY count(*) DESC, spend_category) = 1
)
SELECT folder, date_trunc('month', txn_date)::DATE AS month_start, category,
       count(*) AS txn_count, sum(-amount) AS spent
FROM normalized_statement_rows SEMI JOIN union_keys USING (file_id, row_no)
LEFT JOIN categories USING (folder, payee)
WHERE amount < 0 AND isfinite(amount)
GROUP BY ALL
