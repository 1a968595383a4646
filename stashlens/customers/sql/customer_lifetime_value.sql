-- The value is 0.012 hundredths per minor unit and month of tenure, rounded half up in integers.
WITH totals AS (
    SELECT customer_id, first_name || ' ' || last_name AS name,
           date_diff('month', joined_at, TIMESTAMP '2025-03-01')
               - (joined_at < '2025-03-01' AND joined_at > date_trunc('month', joined_at))::INT
               AS tenure_months,
           count(txn_id) AS total_transactions,
           coalesce(sum(amount_minor), 0) AS minor
    FROM account_holders
    LEFT JOIN ledger_txns ON owner_id = customer_id AND amount_minor > 0
    GROUP BY ALL
)
SELECT * EXCLUDE (minor),
       if(tenure_months > 0, (24 * minor + 1000 * tenure_months) // (2000 * tenure_months), 0)
           ::DECIMAL(36, 0) * 0.01 AS estimated_clv
FROM totals
ORDER BY estimated_clv DESC, customer_id
