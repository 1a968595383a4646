WITH monthly AS (
    SELECT date_trunc('month', txn_at)::DATE AS txn_month, owner_id,
           first_name || ' ' || last_name AS name, sum(amount_minor) AS minor
    FROM ledger_txns
    JOIN account_holders ON customer_id = owner_id
    WHERE amount_minor > 0 AND txn_at IS NOT NULL
    GROUP BY ALL
)
SELECT txn_month,
       (row_number() OVER (PARTITION BY txn_month ORDER BY minor DESC, owner_id))::INT AS place,
       owner_id, name,
       minor::DECIMAL(36, 0) * 0.01 AS deposits,
       minor / sum(minor) OVER (PARTITION BY txn_month) AS month_share
FROM monthly
QUALIFY place <= 10
