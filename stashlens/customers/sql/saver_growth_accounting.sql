WITH active AS (
    SELECT DISTINCT owner_id, date_trunc('month', txn_at)::DATE AS txn_month
    FROM ledger_txns
    WHERE amount_minor > 0 AND owner_id IS NOT NULL AND txn_at < TIMESTAMP '2025-03-01'
), this_month AS (
    SELECT *, txn_month = min(txn_month) OVER (PARTITION BY owner_id) AS is_first FROM active
), month_before AS (
    SELECT owner_id, (txn_month + INTERVAL 1 MONTH)::DATE AS txn_month, true AS was_active
    FROM active
)
SELECT txn_month,
       count(*) FILTER (is_first) AS new_owners,
       count(*) FILTER (NOT is_first AND was_active) AS retained_owners,
       count(*) FILTER (NOT is_first AND was_active IS NULL) AS returned_owners,
       count(*) FILTER (is_first IS NULL) AS lapsed_owners
FROM this_month
FULL JOIN month_before USING (owner_id, txn_month)
WHERE txn_month < DATE '2025-03-01'
GROUP BY ALL
