WITH days AS (
    SELECT DISTINCT ledger_name, txn_date FROM ledger_rows WHERE txn_date IS NOT NULL
), pauses AS (
    SELECT a.ledger_name, a.txn_date AS last_date, b.txn_date AS next_date,
           b.txn_date - a.txn_date AS pause_days
    FROM days a ASOF JOIN days b ON a.ledger_name = b.ledger_name AND a.txn_date < b.txn_date
)
SELECT *, median(pause_days::DOUBLE) OVER (PARTITION BY ledger_name) AS usual_days
FROM pauses
QUALIFY pause_days >= usual_days * 6
