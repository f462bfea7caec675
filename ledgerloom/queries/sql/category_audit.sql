-- uses: report_entries
SELECT account_name,
       CASE WHEN entries IS NULL THEN 'unused' WHEN types IS NULL THEN 'uncategorised' ELSE 'repeated' END AS problem,
       coalesce(entries, 0) AS entry_count, coalesce(types, 0) AS category_count,
       coalesce(money, 0)::DOUBLE AS amount
FROM (SELECT account_name, count(*) AS entries, sum(amount) AS money FROM report_entries GROUP BY ALL)
FULL JOIN (SELECT account_name, count(*) AS types FROM account_categories GROUP BY ALL) USING (account_name)
WHERE account_name IS NOT NULL AND (entries IS NULL OR types IS DISTINCT FROM 1)
