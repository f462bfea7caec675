WITH grouped AS (
    SELECT ledger_name, count(*) AS row_count,
           list_sort(list(txn_date), 'ASC', 'NULLS LAST') AS dates, count(txn_date) AS d,
           list_sort(list(amount::DOUBLE), 'ASC', 'NULLS LAST') AS amounts, count(amount) AS a,
           DATE '1970-01-01' + floor(avg(txn_date - DATE '1970-01-01'))::INTEGER AS date_mean,
           avg(amount) AS amount_mean, stddev_samp(amount) AS amount_std,
           count(description) AS t, min(description) AS description_min, max(description) AS description_max
    FROM ledger_rows
    GROUP BY ledger_name
)
SELECT ledger_name, row_count,
       d AS date_count, row_count - d AS date_nulls, dates[1] AS date_min,
       dates[(d + 1) // 4 + 1] AS date_q1, dates[d // 2 + 1] AS date_q2, dates[(3 * d - 1) // 4 + 1] AS date_q3,
       dates[d] AS date_max, date_mean,
       a AS amount_count, row_count - a AS amount_nulls, amounts[1] AS amount_min,
       amounts[(a + 1) // 4 + 1] AS amount_q1, amounts[a // 2 + 1] AS amount_q2,
       amounts[(3 * a - 1) // 4 + 1] AS amount_q3, amounts[a] AS amount_max, amount_mean, amount_std,
       t AS description_count, row_count - t AS description_nulls, description_min, description_max
FROM grouped
