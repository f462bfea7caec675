-- uses: readable_records
WITH spans AS (
    SELECT ledger_name, min(txn_date) AS opens, max(txn_date) AS closes
    FROM readable_records WHERE txn_date IS NOT NULL GROUP BY ledger_name, file_id
), starts AS (
    SELECT DISTINCT ledger_name, opens AS first_date FROM spans s
    WHERE NOT EXISTS (FROM spans o WHERE o.ledger_name = s.ledger_name AND s.opens - 1 BETWEEN o.opens AND o.closes)
)
SELECT spans.ledger_name, first_date, max(closes) AS last_date, count(*) AS export_count,
       first_date - lag(max(closes)) OVER (PARTITION BY spans.ledger_name ORDER BY first_date) - 1 AS gap_days
FROM spans ASOF JOIN starts ON spans.ledger_name = starts.ledger_name AND opens >= first_date
GROUP BY spans.ledger_name, first_date
