-- uses: parsed_balance_rows
SELECT arrived_at::DATE AS arrival_date, count(*) AS row_count,
       count(*) FILTER (bad_date OR bad_amount) AS bad_rows,
       count(*) FILTER (NOT bad_amount AND arrived_at::DATE - balance_date > 7) AS late_rows
FROM parsed_balance_rows
GROUP BY ALL
