WITH paid AS (
    SELECT plan_id, txn_at::DATE AS paid_on, sum(amount_minor)::DECIMAL(36, 0) * 0.01 AS deposits
    FROM ledger_txns
    SEMI JOIN account_plans USING (plan_id)
    WHERE amount_minor > 0 AND txn_at < TIMESTAMP '2025-03-01'
    GROUP BY ALL
)
SELECT a.plan_id,
       a.paid_on AS last_inflow_date,
       (coalesce(b.paid_on, DATE '2025-03-01') - a.paid_on)::INT AS idle_days,
       b.paid_on AS revived_on,
       b.deposits AS revival_deposits
FROM paid a
ASOF LEFT JOIN paid b ON a.plan_id = b.plan_id AND a.paid_on < b.paid_on
WHERE idle_days > 365
