WITH merged AS (
    FROM (FROM txn_changes UNION ALL BY NAME FROM ledger_txns)
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY change_id DESC NULLS LAST) = 1
        AND change_kind IS DISTINCT FROM 'delete'
), totals AS (
    SELECT customer_id,
           date_diff('month', joined_at - INTERVAL 1 MICROSECOND, DATE '2025-05-01') AS tenure,
           count(txn_id) AS total_transactions,
           coalesce(sum(amount_minor), 0) AS minor
    FROM account_holders
    LEFT JOIN merged ON owner_id = customer_id AND amount_minor > 0
    GROUP BY ALL
), opening AS (
    SELECT owner_id AS customer_id, sum(greatest(amount_minor, 0)) AS opening_minor
    FROM ledger_txns
    GROUP BY ALL
)
SELECT customer_id, total_transactions,
       minor::DECIMAL(36, 0) * 0.01 AS total_deposits,
       (minor - coalesce(opening_minor, 0))::DECIMAL(36, 0) * 0.01 AS deposit_change,
       if(tenure > 0, (24 * minor + 1000 * tenure) // (2000 * tenure), 0)::DECIMAL(36, 0) * 0.01
           AS estimated_clv
FROM totals
LEFT JOIN opening USING (customer_id)
