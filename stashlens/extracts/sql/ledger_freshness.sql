SELECT DATE '2025-03-01' AS run_date,
       (min(DATE '2025-03-01' - txn_at::DATE) FILTER (txn_at < '2025-03-01'))::INT AS days_behind,
       count(*) FILTER (txn_at >= '2025-03-01') AS post_dated_count
FROM ledger_txns
