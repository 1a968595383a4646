WITH aged AS (
    SELECT p.owner_id,
           if(p.is_savings = 1, 'Savings', 'Investment') AS type,
           DATE '2025-03-01'
               - coalesce(max(t.txn_at) FILTER (t.amount_minor > 0), p.created_at)::DATE AS idle,
           sum(t.amount_minor) AS minor
    FROM account_plans p
    LEFT JOIN ledger_txns t USING (plan_id)
    WHERE 1 IN (p.is_savings, p.is_investment) AND p.is_archived = 0 AND p.is_deleted = 0
    GROUP BY p.plan_id, p.owner_id, p.is_savings, p.created_at
)
SELECT type,
       CASE WHEN idle > 730 THEN 'long_inactive'
            WHEN idle > 365 THEN 'inactive'
            WHEN idle > 335 THEN 'due'
            WHEN idle > 90 THEN 'slowing'
            WHEN idle IS NOT NULL THEN 'current'
            ELSE 'undated' END AS band,
       count(*) AS plan_count,
       count(DISTINCT owner_id) AS owner_count,
       coalesce(sum(minor), 0)::DECIMAL(36, 0) * 0.01 AS balance
FROM aged
GROUP BY ALL
