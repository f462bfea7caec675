-- uses: normalized_statement_rows
WITH RECURSIVE sightings AS (
    SELECT list_sort(list(DISTINCT payee)) AS pair
    FROM normalized_statement_rows
    WHERE payee <> '' AND txn_date IS NOT NULL AND isfinite(amount)
    GROUP BY folder, txn_date, amount
), links AS (
    SELECT unnest(pair) AS here, unnest(list_reverse(pair)) AS there
    FROM sightings WHERE len(pair) = 2 GROUP BY pair HAVING count(*) >= 2
), reached AS (
    SELECT DISTINCT payee, payee AS here FROM normalized_statement_rows WHERE payee <> ''
    UNION
    SELECT payee, there FROM reached JOIN links USING (here)
)
SELECT payee, min(here) AS group_payee, count(*) AS group_size FROM reached GROUP BY payee
