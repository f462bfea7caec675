-- uses: report_entries
SELECT account_type, count(*) AS entry_count, coalesce(sum(amount), 0) AS amount,
       row_number() OVER (ORDER BY min(line_no), account_type NULLS FIRST) AS sort_no
FROM report_entries LEFT JOIN account_categories USING (account_name)
GROUP BY account_type
