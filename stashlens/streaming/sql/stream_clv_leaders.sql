WITH valued AS (
    SELECT customer_id, count(*) AS total_transactions,
           date_diff('month', joined_at - INTERVAL 1 MICROSECOND, DATE '2025-02-01') AS tenure,
           if(tenure > 0, (24 * sum(amount_minor) + 1000 * tenure) // (2000 * tenure), 0) AS cents
    FROM account_holders
    JOIN ledger_txns ON owner_id = customer_id AND amount_minor > 0
    GROUP BY customer_id, joined_at
)
SELECT (row_number() OVER (ORDER BY cents DESC, customer_id))::INT AS place,
       customer_id, total_transactions, cents::DECIMAL(36, 0) * 0.01 AS estimated_clv
FROM valued
QUALIFY place <= 100
