WITH deposits AS (
    SELECT d.change_id, d.txn_id, d.plan_id, d.committed_at, d.amount_minor,
           max(c.change_id) AS deciding_id
    FROM txn_changes d
    LEFT JOIN plan_changes c ON c.plan_id = d.plan_id AND c.committed_at <= d.committed_at
    WHERE d.change_kind = 'insert' AND d.amount_minor > 0
    GROUP BY ALL
), states AS (
    SELECT plan_id, change_id, change_kind, is_deleted, is_archived FROM plan_changes
    UNION
    SELECT plan_id, NULL, 'snapshot', is_deleted, is_archived FROM account_plans
)
SELECT d.change_id, d.txn_id, d.plan_id, d.committed_at,
       d.amount_minor::DECIMAL(36, 0) * 0.01 AS amount,
       CASE WHEN s.plan_id IS NULL THEN 'unknown'
            WHEN s.change_kind = 'delete' THEN 'removed'
            WHEN s.is_deleted IS DISTINCT FROM 0 THEN 'deleted'
            WHEN s.is_archived IS DISTINCT FROM 0 THEN 'archived' END AS plan_state
FROM deposits d
LEFT JOIN states s ON s.plan_id = d.plan_id AND s.change_id IS NOT DISTINCT FROM d.deciding_id
WHERE plan_state IS NOT NULL
