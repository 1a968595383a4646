WITH depositors AS (
    SELECT customer_id,
           (DATE '2025-03-01' - max(txn_at)::DATE)::INT AS recency_days,
           count(*) AS inflow_count,
           sum(amount_minor)::DECIMAL(36, 0) * 0.01 AS total_deposits
    FROM ledger_txns
    JOIN account_holders ON customer_id = owner_id
    WHERE amount_minor > 0 AND txn_at < TIMESTAMP '2025-03-01'
    GROUP BY ALL
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY inflow_count) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY total_deposits) - 1) // count(*) OVER ())::INT AS m_score
FROM depositors
