WITH totals AS (
    SELECT customer_id, sum(greatest(amount_minor, 0)) AS minor,
           date_diff('month', joined_at - INTERVAL 1 MICROSECOND, DATE '2025-02-01') AS tenure
    FROM account_holders
    LEFT JOIN ledger_txns ON owner_id = customer_id
    GROUP BY ALL
)
SELECT customer_id,
       if(tenure > 0, (2 * minor + tenure) // (2 * tenure), 0)::DECIMAL(36, 0) * 0.01
           AS monthly_deposits
FROM totals
