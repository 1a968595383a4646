WITH runs AS (
    SELECT customer_id, joined_at,
           unnest(generate_series(DATE '2024-04-01', DATE '2025-03-01', INTERVAL 1 MONTH))::DATE
               AS run_date
    FROM account_holders
), totals AS (
    SELECT run_date, customer_id,
           date_diff('month', joined_at - INTERVAL 1 MICROSECOND, run_date) - 1 AS tenure_months,
           count(txn_id) AS total_transactions,
           coalesce(sum(amount_minor), 0) AS minor
    FROM runs
    LEFT JOIN ledger_txns ON owner_id = customer_id AND amount_minor > 0 AND txn_at < run_date
    WHERE joined_at < run_date
    GROUP BY ALL
)
SELECT * EXCLUDE (minor),
       if(tenure_months > 0, (24 * minor + 1000 * tenure_months) // (2000 * tenure_months), 0)
           ::DECIMAL(36, 0) * 0.01 AS estimated_clv
FROM totals
