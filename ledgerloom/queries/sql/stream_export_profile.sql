-- uses: export_records
SELECT ledger_name, count(*) AS record_count, count(problem) AS bad_records,
       min(day) AS date_min, max(day) AS date_max, count(money) AS amount_count,
       min(money)::DOUBLE AS amount_min, max(money)::DOUBLE AS amount_max,
       avg(money) AS amount_mean, stddev_samp(money) AS amount_std
FROM (SELECT *, if(problem IS NULL, txn_date, NULL) AS day, if(problem IS NULL, amount, NULL) AS money
      FROM export_records WHERE layout_problem IS NULL)
GROUP BY ledger_name
