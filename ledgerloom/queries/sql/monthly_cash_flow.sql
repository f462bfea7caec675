-- uses: imported_ledger_rows
SELECT ledger_name, date_trunc('month', txn_date)::DATE AS month_start, count(*) AS txn_count,
       sum(greatest(amount, 0))::DOUBLE AS inflow, sum(least(amount, 0))::DOUBLE AS outflow,
       coalesce(sum(amount), 0)::DOUBLE AS net_flow
FROM imported_ledger_rows
GROUP BY ALL
