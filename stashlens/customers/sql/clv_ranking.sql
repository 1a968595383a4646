WITH valued AS (
    SELECT customer_id,
           date_diff('month', joined_at - INTERVAL 1 MICROSECOND, DATE '2025-02-01') AS tenure,
           coalesce(sum(amount_minor), 0) AS minor,
           if(tenure > 0, (24 * minor + 1000 * tenure) // (2000 * tenure), 0) AS cents
    FROM account_holders
    LEFT JOIN ledger_txns ON owner_id = customer_id AND amount_minor > 0
    GROUP BY customer_id, joined_at
)
SELECT customer_id,
       cents::DECIMAL(36, 0) * 0.01 AS estimated_clv,
       row_number() OVER best_first AS clv_position,
       rank() OVER (ORDER BY cents DESC) AS clv_rank,
       (1 + 10 * (clv_position - 1) // count(*) OVER ())::INT AS decile,
       sum(cents) OVER best_first / nullif(sum(cents) OVER (), 0) AS cumulative_share
FROM valued
WINDOW best_first AS (ORDER BY cents DESC, customer_id)
