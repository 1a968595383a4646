WITH aged AS (
    SELECT p.owner_id,
           DATE '2025-03-01'
               - coalesce(max(t.txn_at) FILTER (t.amount_minor > 0), p.created_at)::DATE AS idle,
           sum(t.amount_minor) AS minor
    FROM account_plans p
    LEFT JOIN ledger_txns t USING (plan_id)
    WHERE 1 IN (p.is_savings, p.is_investment) AND p.is_archived = 0 AND p.is_deleted = 0
    GROUP BY p.plan_id, p.owner_id, p.created_at
)
SELECT customer_id, first_name || ' ' || last_name AS name,
       count(*) AS plan_count,
       min(idle)::INT AS inactivity_days,
       coalesce(sum(minor), 0)::DECIMAL(36, 0) * 0.01 AS idle_balance
FROM account_holders
JOIN aged ON owner_id = customer_id
GROUP BY ALL
HAVING min(coalesce(idle, 0)) > 365
ORDER BY idle_balance DESC, customer_id
